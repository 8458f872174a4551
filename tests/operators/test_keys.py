"""Tests that surrogate keys are dense, deterministic and assigned without a single-partition stage."""

from pyspark.sql.functions import col, expr, lit

from starloom.operators.keys import (
    compute_key_statistics,
    get_next_key,
    add_surrogate_key,
)
from tests.support import make_df, listed, get_physical_plan, collect_sorted


def test_ordered_keys_do_not_depend_on_partitioning(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    for num_partitions in (1, 13):
        df = (
            spark.range(1_000)
            .repartition(num_partitions)
            .select((-col("id")).alias("natural"))
        )
        keyed_df = add_surrogate_key(df, "key", ["natural"])
        assert collect_sorted(keyed_df) == [
            (key, key - 1_000) for key in range(1, 1_001)
        ]


def test_keys_are_contiguous_with_duplicate_rows_and_empty_partitions(spark):
    duplicates_df = (
        spark.range(900, numPartitions=9)
        .filter("id DIV 100 IN (1, 4, 5)")
        .select(lit("x"))
    )
    keyed_df = add_surrogate_key(duplicates_df, "key", first=2**40)
    assert collect_sorted(keyed_df, "key") == [
        (2**40 + offset,) for offset in range(300)
    ]
    assert "Exchange" not in get_physical_plan(keyed_df)


def test_keys_are_stable_for_nondeterministic_input(spark):
    uuid_col = expr("java_method('java.util.UUID', 'randomUUID')").alias("noise")
    keyed_df = add_surrogate_key(
        spark.range(50, numPartitions=5).select(uuid_col), "key"
    )
    assert collect_sorted(keyed_df) == collect_sorted(keyed_df)


def test_empty_input_yields_no_keys(spark):
    keyed_df = add_surrogate_key(spark.range(0), "key", ["id"])
    assert (keyed_df.columns, keyed_df.count(), get_next_key(keyed_df, "key")) == (
        ["key", "id"],
        0,
        1,
    )


def test_next_key_is_positive():
    assert get_next_key(make_df("key bigint", [(4,), (9,)]), "key") == 10
    assert get_next_key(make_df("key bigint", [(-4,)]), "key") == 1


def test_key_statistics_are_exact():
    keys = [-65, -64, -1, 0, 0, 63, 64, 64, 64, 2**62, None]
    df = make_df("key bigint, flag boolean", [(key, key == 64) for key in keys])
    assert listed(compute_key_statistics(df, "key", "flag")) == [(11, 7, -65, 2**62, 3)]
    assert listed(compute_key_statistics(df.limit(0), "key", "flag")) == [
        (0, 0, 0, 0, 0)
    ]
