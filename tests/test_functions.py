"""Column functions: SET text to arrays, labels, name normalisation, time arithmetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelhouse.functions.text import concat_label, flag_label, normalize_name, set_to_array
from reelhouse.functions.time import month_start, plus_days, seconds_between


def test_set_to_array_keeps_order_repeats_and_empty_items(spark):
    df = spark.createDataFrame(
        [("Trailers, Deleted Scenes",), ("a,,a",), ("",), ("NULL",), (None,), ("\tTrailers , x ",), (" NULL",)],
        "s string",
    )
    got = [r[0] for r in df.select(set_to_array("s")).collect()]
    assert got == [
        ["Trailers", "Deleted Scenes"],
        ["a", "", "a"],
        [],
        [],
        [],
        ["Trailers", "x"],
        ["NULL"],
    ]


def test_concat_label_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    assert [r[0] for r in df.select(concat_label("x", ",", "y")).collect()] == ["a,b", None]


def test_flag_label_treats_any_non_zero_as_yes(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "f smallint")
    assert [r[0] for r in df.select(flag_label("f", "active", "")).collect()] == ["", "active", "active", ""]


def test_normalize_name_folds_case_and_space_but_keeps_accents(spark):
    df = spark.createDataFrame([("  JOSÉ   Luis ",), ("josé luis",), ("Jose Luis",), ("STRASSE",), ("straße",)], "n string")
    got = [r[0] for r in df.select(normalize_name("n")).collect()]
    assert got[0] == got[1] == "josé luis"
    assert got[2] == "jose luis"
    assert got[3] == got[4] == "strasse"


def test_time_helpers_ignore_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2021-03-13 12:00:00", "2021-03-14 12:00:00")], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        r = df.select(seconds_between("a", "b"), plus_days("a", 1), month_start("b")).first()
        assert r[0] == 86400
        assert str(r[1]) == "2021-03-14 12:00:00"
        assert str(r[2]) == "2021-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
