"""Tests that lookup joins match a plain join and spread hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    sha1,
    spark_partition_id,
    xxhash64,
)

from starloom.operators.dedup import first_per_key
from starloom.operators.joins import (
    flag_key_exists,
    repartition_with_salt,
    has_hot_key,
    find_hot_keys,
    lookup_join,
)
from starloom.sources.scratch import materialize
from tests.support import make_df, get_physical_plan, collect_sorted

NUM_ROWS = 300_000


@pytest.fixture
def skewed(spark, configure):
    """Disable broadcast joins and AQE, and return rows whose keys are 1/3 key 7, 1/3 null and 1/3 uniform."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr("id", key_expr)


@pytest.fixture
def labels(spark):
    """Return a lookup table covering most keys. Its join key is INT, whereas `skewed` uses BIGINT."""
    return spark.range(900).selectExpr("CAST(id AS INT) AS key", "id * 2 AS label")


def digest(df):
    return df.agg(count("*"), bit_xor(xxhash64(*sorted(df.columns)))).first()


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, labels, how):
    salted_df = lookup_join(skewed, labels, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert digest(salted_df) == digest(skewed.join(labels, "key", how))


def test_hot_keys_are_split_across_partitions(skewed, labels, configure):
    configure("spark.sql.shuffle.partitions", "24")
    assert max_partition_size(skewed.join(labels, "key", "left")) >= NUM_ROWS / 3
    assert max_partition_size(lookup_join(skewed, labels, "key")) < NUM_ROWS / 10


def test_duplicate_keys_from_single_file_stay_balanced_across_chained_joins(
    skewed, labels
):
    single_file_df = materialize(
        skewed.selectExpr("key", "key AS other", "sha1(string(id))").coalesce(1)
    )
    first_join_df = lookup_join(single_file_df, labels, "key")
    second_join_df = lookup_join(
        first_join_df,
        labels.toDF("other", "other_label"),
        "other",
        sample_from=single_file_df,
    )
    assert max_partition_size(first_join_df) < NUM_ROWS / 4
    assert max_partition_size(second_join_df) < NUM_ROWS / 4
    assert second_join_df.filter("label <=> other_label").count() == NUM_ROWS


def test_salt_does_not_depend_on_row_index_after_deduplication(skewed, labels):
    materialized_df = materialize(
        skewed.withColumn("padding", sha1(col("id").cast("string")))
    )
    assert "row_index" in get_physical_plan(lookup_join(materialized_df, labels, "key"))
    dedup_plan = get_physical_plan(
        lookup_join(
            first_per_key(materialized_df, ["id"]),
            labels,
            "key",
            sample_from=materialized_df,
        )
    )
    assert "_salt" in dedup_plan
    assert "row_index" not in dedup_plan


def test_salted_repartition_splits_hot_keys_and_colocates_other_keys(skewed, configure):
    configure("spark.sql.shuffle.partitions", "24")
    repartitioned_df = repartition_with_salt(skewed, "key", skewed)
    assert digest(repartitioned_df) == digest(skewed)
    assert max_partition_size(repartitioned_df) < NUM_ROWS / 10
    partitions_per_key_df = (
        repartitioned_df.select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert collect_sorted(partitions_per_key_df.filter("count > 1"), "key") == [
        (7,),
        (None,),
    ]


def test_has_hot_key_distinguishes_skewed_from_uniform_columns(skewed):
    assert (has_hot_key(skewed, "key"), has_hot_key(skewed, "id")) == (True, False)


def test_only_keys_exceeding_average_partition_size_are_hot(skewed):
    assert len(find_hot_keys(skewed, xxhash64("key"))) == 2
    assert find_hot_keys(skewed, xxhash64("id")) == {}
    assert find_hot_keys(skewed.limit(0), xxhash64("id")) == {}


def test_small_lookup_table_is_broadcast_unless_shuffle_is_forced(
    skewed, labels, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, labels, "key"))
    shuffle_plan = get_physical_plan(lookup_join(skewed, labels, "key", shuffle=True))
    assert "SortMergeJoin" in shuffle_plan
    assert "_salt" in shuffle_plan


def test_rejects_join_type_incompatible_with_salting(skewed, labels):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, labels, "key", "full")


def test_duplicate_parent_keys_do_not_fan_out_rows():
    child_df = make_df("key int", [(1,), (2,), (None,)])
    parent_df = make_df("key int", [(1,), (1,), ()])
    flagged_df = flag_key_exists(child_df, parent_df, "key", "known")
    assert collect_sorted(flagged_df) == [(1, True), (2, False), (None, False)]
