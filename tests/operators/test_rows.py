"""Tests for deduplication, schema conformance, row validation and summary helpers."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1
from pyspark.sql.types import StructType

from starloom.operators.conform import (
    with_pushdown_barrier,
    conform_to_schema,
    nan_to_null,
    add_audit_timestamp,
)
from starloom.operators.dedup import first_per_key, flag_first_occurrence, last_per_key
from starloom.operators.screening import validate_rows
from starloom.operators.summaries import (
    period_over_period_growth,
    sort_descending,
    sort_ascending,
    percent_of_total,
)
from tests.support import make_df, listed, get_physical_plan, collect_sorted


def test_deduplication_keeps_entire_row_including_nulls():
    versions_df = make_df(
        "key int, version int, value string", [(1, 1, "old"), (1, 2), (1, None, "x")]
    )
    assert listed(last_per_key(versions_df, ["key"], "version")) == [(1, 2, None)]
    assert listed(first_per_key(versions_df.dropna(), ["key"], "version")) == [
        (1, 1, "old")
    ]


@pytest.mark.parametrize("order", [(), ("id",)])
def test_deduplication_applies_group_limit_before_shuffle(spark, order):
    plan = get_physical_plan(
        first_per_key(spark.range(99).withColumn("key", F.hash("id")), ["key"], *order)
    )
    pre_shuffle_plan = plan[plan.index("Exchange") :]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_null_keys_are_never_duplicates():
    df = make_df("id int, sku string", [(3, "a"), (1, "a"), (2, "A"), (4,), (5,)])
    flagged_df = flag_first_occurrence(df, col("sku"), "id", "first")
    assert collect_sorted(flagged_df.filter("NOT first"), "id") == [(3,)]


def test_conform_to_schema_raises_on_overflow_unless_lenient():
    df = make_df("extra int, b double, a int", [(0, 1e9, 1)])
    schema = StructType.fromDDL("a string, b decimal(4,1)")
    assert listed(conform_to_schema(df, schema, lenient=True)) == [("1", None)]
    with pytest.raises(PySparkException):
        conform_to_schema(df, schema).collect()


def test_nan_becomes_null_only_in_floating_point_columns():
    df = make_df("a double, b float, c string", [("NaN", "NaN", "NaN"), (1.5, 2, "x")])
    assert listed(nan_to_null(df)) == [(None, None, "NaN"), (1.5, 2.0, "x")]


def test_audit_timestamp_is_constant_within_a_load(spark):
    assert (
        add_audit_timestamp(spark.range(99, numPartitions=4), "at")
        .select("at")
        .distinct()
        .count()
        == 1
    )
    fixed_timestamp_df = add_audit_timestamp(
        spark.range(1), "at", datetime(2025, 1, 1, tzinfo=UTC)
    )
    assert listed(fixed_timestamp_df.select(col("at").cast("string"))) == [
        ("2025-01-01 00:00:00",)
    ]


def test_pushdown_barrier_prevents_filter_from_recomputing_expression(spark):
    df = spark.range(9).select(sha1(col("id").cast("string")).alias("digest"))
    assert (
        get_physical_plan(
            with_pushdown_barrier(df).filter("digest > '3' AND digest < 'c'")
        ).count("sha1(")
        == 1
    )


def test_validation_reports_first_failed_rule_and_treats_null_as_failure():
    rules = {"negative": col("x") >= 0, "odd": col("x") % 2 == 0}
    valid_df, rejected_df = validate_rows(
        make_df("x int", [(2,), (3,), (-3,), (None,)]), rules
    )
    assert listed(valid_df) == [(2,)]
    assert collect_sorted(rejected_df) == [
        (-3, "negative"),
        (3, "odd"),
        (None, "negative"),
    ]


def test_null_sorts_as_largest_value():
    df = make_df(
        "label string, x int", [("b", 1), (None, 1), ("c", None), ("a", 1), ("d", 2)]
    )
    descending_df = sort_descending(df, "x", ["label"])
    ascending_df = sort_ascending(df, "x", ["label"])
    assert [row.label for row in descending_df.collect()] == ["c", "d", "a", "b", None]
    assert [row.label for row in ascending_df.collect()] == ["a", "b", None, "d", "c"]


def test_percent_of_total_and_period_over_period_growth():
    yearly_df = make_df(
        "year int, x decimal(18,2)", [(2021, 40), (2023, 50), (2024, 0), (2025, 70)]
    )
    metrics_df = yearly_df.select(
        "year", percent_of_total("x"), period_over_period_growth("x", "year")
    ).toDF("y", "s", "g")
    assert collect_sorted(metrics_df) == [
        (2021, 25.0, None),
        (2023, 31.3, 25.0),
        (2024, 0.0, -100.0),
        (2025, 43.8, None),
    ]
