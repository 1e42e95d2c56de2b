"""Edge cases of the column rules, one small DataFrame per rule."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from leadflow.functions import columns as C
from leadflow.operators.relational import asc, desc, first_per_key
from leadflow.rules import DEFAULT_RULES


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_test_title_rule(spark):
    titles = ["TEST a", "PrUeBa", "Prueba", "No contesta", "Pr[eba", "prueba", None, "Deal", "contestar"]
    df = one_col(spark, titles)
    kept = [r.x for r in df.where(~C.is_test_title("x", DEFAULT_RULES.test_title_pattern)).collect()]
    # Lower-case "prueba" does not start with 'P' or 'r' followed by 'R'/'r', so it stays.
    assert sorted(kept) == ["Deal", "prueba"]


def test_qualification_flag(spark):
    df = one_col(spark, ["C17:LOSE", "LOSE", None, "C17:UC_K8WTPA x"])
    got = [r.q for r in df.select(C.contains_any("x", DEFAULT_RULES.unqualified_stages).alias("c"))
           .select((~F.col("c")).alias("q")).collect()]
    assert got == [False, True, None, False]


def test_stage_exclusion_is_substring_and_drops_null(spark):
    df = one_col(spark, ["RENEWAL_CALL", "WON", None])
    assert [r.x for r in df.where(C.lacks_all("x", ["NEW"])).collect()] == ["WON"]


def test_blank_to_null(spark):
    df = one_col(spark, ["   ", "\t", " a ", " b\t"])
    assert [r.y for r in df.select(C.blank_to_null("x").alias("y")).collect()] == [None, None, "a", "b"]


def test_first_token(spark):
    df = one_col(spark, ["11 12", " 13", "", None])
    assert [r.y for r in df.select(C.first_token("x").alias("y")).collect()] == ["11", "", "", None]


def test_geo_id(spark):
    df = one_col(spark, ["geoTargetConstants/42", "unknown", "", "geoTargetConstants/", None,
                         "geoTargetConstants/x geoTargetConstants/7", "a geoTargetConstants/9z"])
    got = [r.y for r in df.select(C.extract_after("x", "geoTargetConstants/").alias("y")).collect()]
    assert got == ["42", None, None, None, None, None, "9"]


def test_title_case(spark):
    df = one_col(spark, ["PERFORMANCE_MAX", None, "search", "DEMAND__GEN"])
    got = [r.y for r in df.select(C.title_case_words("x").alias("y")).collect()]
    assert got == ["Performance_Max", None, "Search", "Demand__Gen"]


def test_platform_attribution(spark):
    df = spark.createDataFrame([(None, "google"), ("m", "Facebook"), ("m", "google facebook"), ("m", None),
                                ("", "tiktok")], "mid string, ch string")
    got = [r.p for r in df.select(C.attribute_platform("mid", "ch", DEFAULT_RULES).alias("p")).collect()]
    assert got == [None, "Meta", "Google ads", "Google ads", "Google ads"]


def test_utc_date_ignores_session_zone(spark):
    instant = datetime(2024, 2, 1, 0, 30, tzinfo=timezone(timedelta(hours=1)))
    df = spark.createDataFrame([(instant,)], "t timestamp")
    assert df.select(C.utc_date("t").alias("d")).first().d == date(2024, 1, 31)


def test_week_and_month(spark):
    df = spark.createDataFrame([(date(2023, 1, 1),)], "d date")
    r = df.select(C.week_start("d").alias("w"), C.month_start("d").alias("m")).first()
    assert (r.w, r.m) == (date(2022, 12, 26), date(2023, 1, 1))


def test_safe_ratio(spark):
    df = spark.createDataFrame([(10.0, 0), (10.0, None), (10.0, 4)], "a double, b bigint")
    assert [r.r for r in df.select(C.safe_ratio("a", "b").alias("r")).collect()] == [0.0, 0.0, 2.5]


def test_region_translation(spark):
    df = one_col(spark, ["Principality of Asturias", "the Region of Murcia", "Andalusia", "andalusia", None])
    got = [r.y for r in df.select(C.translate_region("x", DEFAULT_RULES.region_translations).alias("y")).collect()]
    assert got == ["Asturias", "Región de Murcia", "Andalucía", "andalusia", None]


def test_exact_sum_is_order_free(spark):
    values = [0.1] * 10 + [0.2] * 7 + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    assert df.agg(C.exact_sum("x").alias("s")).first().s == 2.4


def test_latest_closing_deal_wins_ties_by_text_id(spark):
    df = spark.createDataFrame(
        [(1, "9", date(2024, 1, 5)), (1, "10", date(2024, 1, 5)), (1, "8", None)],
        "k int, deal_id string, closed date",
    )
    got = first_per_key(df, ["k"], [desc("closed", nulls_first=False), asc("deal_id")]).first()
    assert got.deal_id == "10"


def test_first_name_puts_null_first(spark):
    df = spark.createDataFrame([(1, "B"), (1, "A"), (1, None)], "k int, name string")
    assert first_per_key(df, ["k"], [asc("name")]).first().name is None


def test_strict_cast_fails_on_bad_value(spark):
    import pytest
    from pyspark.sql.types import LongType, StructField, StructType

    from leadflow.sources.tables import conform

    df = spark.createDataFrame([("12",), ("x1",)], "contact_id string")
    with pytest.raises(Exception, match="not castable"):
        conform(df, StructType([StructField("contact_id", LongType())])).collect()


def test_scan_fails_on_a_column_of_another_type(spark, tmp_path):
    import pytest

    from leadflow.sources.tables import source_scan

    # A contacts export whose id column holds text: made up for the test.
    spark.createDataFrame([("12", None, "28001"), ("x1", None, None)],
                          "contact_id string, date_create timestamp, address_postal_code string") \
        .write.parquet(str(tmp_path / "crm_contacts.parquet"))
    with pytest.raises(Exception):
        source_scan(spark, str(tmp_path), "crm_contacts").collect()
