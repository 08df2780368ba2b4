"""Test code paths specific to large or skewed data, and the physical plans of the main jobs."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from tallyward.operators import skew
from tallyward.operators.bitmap import KeyBitmap
from tallyward.plans import data_quality, reports, trends
from tests.messy_tables import generate_messy_tables
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def flooded_dir(spark, tmp_path_factory):
    """Write a skewed version of the messy tables in which duplicates of one entry make up a third of all entries."""
    tables = generate_messy_tables()
    hot_row = next(
        row
        for row in tables["data_values"]
        if (row["unit_uid"], row["element_uid"]) == ("f1", "tests")
    )
    tables["data_values"] += [hot_row | {"period_code": "202306"}] * (
        len(tables["data_values"]) // 2
    )
    return write_tables(tmp_path_factory.mktemp("flooded") / "tables", **tables)


def create_skewed_df(spark):
    return spark.range(0, 4000, 1, 16).selectExpr(
        "IF(id % 2 = 0, 'hot', string(id)) AS key"
    )


def largest_partition_share(df) -> float:
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_skewed_keys_are_detected(spark, nothing_is_small):
    df = create_skewed_df(spark)
    assert list(skew.find_skewed_keys(df, ["key"]).values()) == [8]
    assert skew.find_skewed_keys(df.filter("key != 'hot'"), ["key"]) == {}
    assert skew.find_skewed_keys(df.filter("false"), ["key"]) == {}


def test_non_broadcast_join_distributes_skewed_key_across_partitions(
    spark, nothing_is_small
):
    joined_df = skew.skew_aware_join(
        create_skewed_df(spark),
        create_df(spark, "key STRING, label INT", [("hot", 1), ("3", 2)]),
        ["key"],
    )
    assert largest_partition_share(joined_df) < 0.3


def test_aggregation_distributes_skewed_key_across_partitions(spark, nothing_is_small):
    df = spark.range(0, 4000, 1, 16).selectExpr("IF(id % 2 = 0, 0, id) AS key", "id")
    aggregated_df = skew.aggregate_by_key(
        df,
        ["key"],
        lambda input_df: input_df.groupBy("key", "id").agg(F.count("*").alias("rows")),
    )
    assert aggregated_df.count() == 4000
    assert largest_partition_share(aggregated_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, nothing_is_small, how):
    df = create_skewed_df(spark).selectExpr("IF(key LIKE '1%', NULL, key) AS key")
    lookup_df = create_df(
        spark,
        "key STRING, label INT",
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
    )
    assert_rows_equal(
        skew.skew_aware_join(df, lookup_df, ["key"], how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "job",
    [
        trends.monthly_series,
        trends.rolling_calendar_average,
        trends.robust_outliers,
        trends.series_trends,
    ],
)
def test_deduplication_monthly_totals_and_windows_share_one_shuffle(
    spark, messy_dir, job
):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", physical_plan(job(spark, messy_dir))
    )
    assert sum("unit_uid" in keys and "element_uid" in keys for keys in shuffles) == 1


def test_bitmap_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "string(id) AS word", "IF(id % 3 = 0, NULL, id) AS bits", "id"
    )
    bitmap = KeyBitmap(df.filter("id < 1000").select("word", "bits"), 1000)
    assert bitmap.ruled_out(df).filter("id < 1000").isEmpty()
    assert bitmap.likely(df).count() == 20_000 - bitmap.ruled_out(df).count() < 3000


def test_service_volumes_prunes_columns_pushes_filters_and_avoids_shuffle_joins(
    spark, messy_dir, settings
):
    settings({"spark.sql.maxMetadataStringLength": "500"})
    plan = physical_plan(reports.service_volumes(spark, messy_dir))
    assert (
        "ReadSchema: struct<element_uid:string,period_code:string,unit_uid:string,raw_value:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(element_uid), IsNotNull(period_code), IsNotNull(unit_uid)]"
        in plan
    )
    assert not re.search("SortMergeJoin|Python|Cartesian|NestedLoop", plan)


def test_audit_sample_applies_group_limit_before_shuffle(spark, messy_dir):
    assert re.search(
        r"WindowGroupLimit .*, 20, Partial",
        physical_plan(data_quality.audit_sample(spark, messy_dir)),
    )
