"""Geoelectric GeoJSON snapshot files read with a declared schema.

Snapshots are FeatureCollections whose features carry a point geometry
(``[longitude, latitude]``, RFC 7946 order) and the properties ``Ex``, ``Ey``
and ``distance_nearest_station``.  Files are kept in a mirror of the feed:
``<mirror>/<host>/<path>`` holds ``https://<host>/<path>``, so each feature
keeps the URL it came from, and the snapshot time is read from the file name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridloom.functions.names import snapshot_time

FEATURE_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "features",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("type", T.StringType()),
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField("type", T.StringType()),
                                    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
                                ]
                            ),
                        ),
                        T.StructField(
                            "properties",
                            T.StructType(
                                [
                                    T.StructField("Ex", T.DoubleType()),
                                    T.StructField("Ey", T.DoubleType()),
                                    T.StructField("distance_nearest_station", T.DoubleType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


def read_snapshots(spark: SparkSession, mirror: str, swap_axes: bool = False) -> DataFrame:
    """One row per feature of every snapshot file under ``mirror``; repeated features stay.

    ``swap_axes`` reads coordinates as ``[latitude, longitude]`` for feeds that
    do not follow the GeoJSON order.
    """
    files = (
        spark.read.schema(FEATURE_COLLECTION)
        .option("multiLine", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.[jJ][sS][oO][nN]")
        .json(mirror)
        .select(F.col("_metadata.file_path").alias("file_path"), F.explode("features").alias("f"))
    )
    relative = F.regexp_extract("file_path", "^.*?" + re.escape(mirror.rstrip("/")) + "/(.*)$", 1)
    url = F.concat(F.lit("https://"), relative)
    first, second = F.get(F.col("f.geometry.coordinates"), 0), F.get(F.col("f.geometry.coordinates"), 1)
    lon, lat = (second, first) if swap_axes else (first, second)
    return files.select(
        url.alias("url"),
        snapshot_time(url).alias("valid_time"),
        lon.alias("longitude"),
        lat.alias("latitude"),
        F.col("f.properties.Ex").cast("float").alias("ex"),
        F.col("f.properties.Ey").cast("float").alias("ey"),
        F.col("f.properties.distance_nearest_station").alias("distance"),
    )
