"""GeoJSON snapshots read from a feed mirror built by the test."""

from __future__ import annotations

import datetime as dt
import json

from gridloom.sources import geojson


def feature(lon, lat, ex, ey, near):
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [lon, lat]},
        "properties": {"Ex": ex, "Ey": ey, "distance_nearest_station": near},
    }


def write(mirror, rel, features):
    path = mirror / rel
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}))


def test_features_keep_url_time_and_order(spark, tmp_path):
    # made up for the test: two snapshots of a feed mirrored under <host>/<path>
    mirror = tmp_path / "mirror"
    write(mirror, "feed.invalid/products/1D/20240301T003000-01-x.json", [feature(-100.0, 30.0, 1.5, None, 12.0)] * 2)
    write(mirror, "feed.invalid/products/3D/20240301T010000-02-x.json", [feature(-99.5, 30.5, -2.0, 3.0, -1.0)])
    (mirror / "feed.invalid/products/1D/notes.txt").write_text("not a snapshot")
    rows = geojson.read_snapshots(spark, str(mirror)).orderBy("url").collect()
    assert len(rows) == 3
    first = rows[0]
    assert first.url == "https://feed.invalid/products/1D/20240301T003000-01-x.json"
    assert first.valid_time == dt.datetime(2024, 3, 1, 0, 30)
    assert (first.longitude, first.latitude, first.ex, first.ey, first.distance) == (-100.0, 30.0, 1.5, None, 12.0)
    assert rows[2].distance == -1.0
    swapped = geojson.read_snapshots(spark, str(mirror), swap_axes=True).orderBy("url").collect()
    assert (swapped[0].longitude, swapped[0].latitude) == (30.0, -100.0)
