"""CSV interchange keeps NULL apart from empty text, blanks, accents and 64-bit ids."""

from __future__ import annotations

from gridloom.plans import interchange, reference_sql
from oracle import assert_matches


def test_grid_points_round_trip(spark, roots, tmp_path):
    for i, root in enumerate(roots):
        df = interchange.csv_interchange(spark, root, str(tmp_path / f"csv{i}"))
        assert_matches(df, root, reference_sql("csv_interchange"))


def test_awkward_text_survives(spark, tmp_path):
    # made-up place names for the test: blanks, quotes, separators, a line break, NULL and ''
    rows = [(1 << 40, " Québec ", 'a "b", c'), (2, "", None), (3, None, "line\nbreak")]
    df = spark.createDataFrame(rows, "id bigint, region string, note string")
    back = interchange.csv_round_trip(df, str(tmp_path / "t"))
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_that_looks_like_the_null_marker_survives(spark, tmp_path):
    rows = [(1, "\\N"), (2, "\\\\N"), (3, None), (4, "\\"), (5, "N")]
    df = spark.createDataFrame(rows, "id int, note string")
    assert sorted(interchange.csv_round_trip(df, str(tmp_path / "n")).collect()) == sorted(df.collect())
