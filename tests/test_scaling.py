"""Test the query plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from dosemart.model import IMMUNIZATION
from dosemart.operators.as_of import join_as_of
from dosemart.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    LookupTable,
    null_safe_join,
)
from dosemart.operators.star import derive_sorted_table, derive_facts, sort_table
from dosemart.plans.feeds.flatten import bed_occupancy_flatten
from dosemart.plans.feeds.searches import bed_state_search
from dosemart.plans.quality.profile import column_profile
from dosemart.plans.reports.geography import top_institutions_per_state
from dosemart.sources.tables import read_records


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark, configure, nothing_fits_a_broadcast):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(240_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_derive_facts_prunes_columns_and_shuffles_once(spark, small_sample, plan_of):
    plan = plan_of(derive_facts(read_records(spark, small_sample)))
    read_columns = re.findall(r"(\w+):string", plan.partition("ReadSchema")[2])
    assert sorted(read_columns) == sorted(IMMUNIZATION.sources)
    assert "PushedFilters: [IsNotNull(paciente_id)]" in plan
    assert plan.count("Exchange") == 1


def test_facts_are_deduplicated_and_sorted_in_one_shuffle(spark, small_sample, plan_of):
    assert (
        plan_of(
            derive_sorted_table(read_records(spark, small_sample), IMMUNIZATION)
        ).count("Exchange")
        == 1
    )


def test_all_columns_are_profiled_in_one_scan(spark, small_sample, plan_of):
    assert (
        plan_of(column_profile(spark, small_sample)).count(
            "vaccination_records.parquet"
        )
        == 1
    )


def test_flatten_avoids_shuffles_and_python_udfs(spark, small_sample, plan_of):
    assert not re.search(
        "Exchange|Python|Arrow", plan_of(bed_occupancy_flatten(spark, small_sample))
    )


def test_top_n_queries_apply_limit_per_partition_first(spark, small_sample, plan_of):
    assert "TakeOrderedAndProject" in plan_of(bed_state_search(spark, small_sample))
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(top_institutions_per_state(spark, small_sample)),
    )


def test_lookup_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, configure, plan_of
):
    configure(
        {BROADCAST_LIMIT_SETTING: "10000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    small, large = (
        LookupTable(spark.range(10).selectExpr("id", f"repeat('x', {size}) AS name"))
        for size in (9, 2000)
    )
    assert "BroadcastHashJoin" in plan_of(small.join_to(spark.range(100), ["id"]))
    assert "Broadcast" not in plan_of(large.join_to(spark.range(100), ["id"]))


def test_large_lookup_table_is_not_broadcast_despite_small_compressed_size(
    spark, configure, plan_of
):
    configure({BROADCAST_LIMIT_SETTING: "1000000"})
    compressible_lookup = LookupTable(
        spark.range(1000).selectExpr("id", "repeat('x', 2000) AS name")
    )
    assert "Broadcast" not in plan_of(
        compressible_lookup.join_to(spark.range(100), ["id"], "left")
    )


def test_as_of_join_does_not_materialize_one_lookup_row_per_day(spark):
    df = spark.range(640).selectExpr(
        "'a' AS site", "date_from_unix_date(int(id)) AS day"
    )
    joined_df = join_as_of(
        df, df.filter("day = '1970-01-11'").withColumn("version", lit(1)), "site"
    )
    assert dict(joined_df.groupBy("version").count().collect()) == {None: 10, 1: 630}
    assert spark.read.parquet(*joined_df.inputFiles()).count() == 20


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_share(skewed.join(counts_df, "key")) > 1 / 3
    assert max_partition_share(LookupTable(counts_df).join_to(skewed, ["key"])) < 1 / 5


def test_aqe_skew_join_splits_unsalted_hot_key(skewed, configure, plan_of):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = skewed.groupBy("key").count()
    for right_df in (counts_df, LookupTable(counts_df).rows):
        joined_df = null_safe_join(skewed, right_df, ["key"])
        joined_df.toArrow()
        assert "skew=true" in plan_of(joined_df)


def test_sort_spreads_skewed_date_across_partitions(skewed):
    facts_df = skewed.selectExpr(
        "key AS jab_date", *(f"id AS {column}" for column in IMMUNIZATION.columns[:-1])
    )
    partition_ids = (
        sort_table(facts_df, IMMUNIZATION)
        .select(spark_partition_id().alias("file"))
        .toArrow()
    )
    assert (
        max(partition_ids["file"].value_counts().field("counts").to_pylist())
        < len(partition_ids) / 5
    )
