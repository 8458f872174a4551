"""Shared helpers to validate, write, audit and query the retail and weather star schemas."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, lit

from starloom.operators.conform import add_audit_timestamp
from starloom.operators.constraints import ConstraintViolation, check_unique, require
from starloom.operators.joins import flag_key_exists
from starloom.operators.keys import compute_key_statistics
from starloom.operators.summaries import union_all
from starloom.session import run_concurrently
from starloom.sources.layout import DeriveFn
from starloom.sources.tables import Table
from starloom.sources.warehouse import Derivable, Warehouse

log = logging.getLogger(__name__)

Star = Mapping[Table, DataFrame]


def _collect_key_stats(
    spark: SparkSession, star: Star, tables: Iterable[Table]
) -> dict[Table, Row]:
    def collect_stats(table: Table) -> tuple[Table, Row]:
        return table, compute_key_statistics(star[table], table.key).first()

    return dict(
        run_concurrently(spark, [partial(collect_stats, table) for table in tables])
    )


def _resolve_foreign_keys(
    table: Table, star: Star, keys: Mapping[Table, Row]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return a table's rows and, per foreign key, a condition that is false for orphaned rows.

    If the statistics in ``keys`` show that a dimension's keys are contiguous, a min/max range
    check is sufficient and avoids joining to the dimension.
    """
    df, fk_conditions = star[table], {}
    for column, parent in table.references.items():
        stats = keys[parent]
        if stats.distinct_keys == stats.max_key - stats.min_key + 1:
            fk_conditions[column] = expr(
                f"{column} BETWEEN {stats.min_key} AND {stats.max_key}"
            )
        else:
            parent_keys = star[parent].select(parent.key).toDF(column)
            df = flag_key_exists(
                df, parent_keys, column, f"{column}_known", sample_from=star[table]
            )
            fk_conditions[column] = expr(f"{column} IS NULL OR {column}_known")
    return df, fk_conditions


def _require_valid_rows(table: Table, star: Star, keys: Mapping[Table, Row]) -> None:
    """Validate primary key uniqueness and all row-level constraints in a single pass."""
    df, fk_conditions = _resolve_foreign_keys(table, star, keys)
    required_columns = [field.name for field in table.schema if not field.nullable]
    conditions = (
        {
            f"{column} filled": expr(f"{column} IS NOT NULL")
            for column in required_columns
        }
        | {rule: expr(condition) for rule, condition in table.checks.items()}
        | {f"{column} known": condition for column, condition in fk_conditions.items()}
    )
    violation_flags = {
        f"breach_{i}": ~condition for i, condition in enumerate(conditions.values())
    }
    counts = compute_key_statistics(
        df.withColumns(violation_flags), table.key, *violation_flags
    ).first()
    violation_counts = {
        rule: counts[flag] for rule, flag in zip(conditions, violation_flags)
    }
    violation_counts[f"{table.key} unique"] = counts.row_count - counts.distinct_keys
    if violations := {
        f"{table.name}: {rule}": n for rule, n in violation_counts.items() if n
    }:
        raise ConstraintViolation(violations)


def _require_unique_rows(table: Table, star: Star) -> None:
    rule = f"{table.name}: {', '.join(table.unique)} unique"
    require(check_unique(star[table], rule, table.unique))


def store(
    warehouse: Warehouse,
    star: Star,
    star_tables: Sequence[Table],
    derivations: Mapping[Table, DeriveFn] | None = None,
) -> None:
    """Overwrite some or all tables of a star schema, writing dimensions before facts.

    Reloading a dimension reassigns its surrogate keys. Stored tables that reference it but are not
    rebuilt would have stale foreign keys, so they are invalidated and become unreadable. For
    ``derivations``, see `Derivable`.
    """
    not_rebuilt = [table for table in star_tables if table not in star]
    warehouse.invalidate(
        [table for table in not_rebuilt if star.keys() & table.references.values()]
    )
    parents = {parent for table in star_tables for parent in table.references.values()}
    derivations = derivations or {}
    contents = {
        table: Derivable(df, derivations.get(table)) for table, df in star.items()
    }
    warehouse.replace_all(
        {table: rows for table, rows in contents.items() if table in parents},
        {table: rows for table, rows in contents.items() if table not in parents},
    )


def publish(
    warehouse: Warehouse,
    star: Star,
    star_tables: Sequence[Table],
    derivations: Mapping[Table, DeriveFn] | None = None,
) -> None:
    """Validate the tables in ``star`` against their declared constraints, then `store` them.

    If validation fails, `ConstraintViolation` is raised before any write, leaving the stored
    tables unchanged.
    """
    parents = {parent for table in star for parent in table.references.values()}
    key_stats = _collect_key_stats(warehouse.spark, star, parents)
    facts_first = sorted(star, key=parents.__contains__)
    checks = [
        partial(_require_valid_rows, table, star, key_stats) for table in facts_first
    ]
    checks += [
        partial(_require_unique_rows, table, star)
        for table in facts_first
        if table.unique
    ]
    run_concurrently(warehouse.spark, checks)
    store(warehouse, star, star_tables, derivations)


def replace_if_passed(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    report: DataFrame,
    rules: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite a table only if the given rules (default: all) passed in the constraint report."""
    require(report, rules)
    return warehouse.replace(table, df)


def write_constraint_report(
    warehouse: Warehouse, table: Table, report: DataFrame
) -> DataFrame:
    """Write a constraint report and return it.

    If every rule passed, also overwrite ``<name>_passed`` with a timestamped copy, recording when
    the data last passed validation. Otherwise skip that write and log a warning.
    """
    stored = warehouse.replace(table, report)
    last_passed = Table(
        table.layer, f"{table.name}_passed", "The last report without violations"
    )
    try:
        replace_if_passed(
            warehouse, last_passed, add_audit_timestamp(stored, "checked_at"), stored
        )
    except ConstraintViolation as exc:
        log.warning("Left %s unchanged. %s", last_passed.name, exc)
    return stored


def audit_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Return each stored table's row count, distinct key count, max key and orphaned row count."""
    star = {table: warehouse.read(table) for table in tables}
    parents = {parent for table in tables for parent in table.references.values()}
    key_stats = _collect_key_stats(warehouse.spark, star, parents)

    def audit_table(table: Table) -> DataFrame:
        df, fk_conditions = _resolve_foreign_keys(table, star, key_stats)
        flagged = df.withColumn(
            "dangling_keys", ~reduce(and_, fk_conditions.values(), lit(True))
        )
        stats = compute_key_statistics(flagged, table.key, "dangling_keys").drop(
            "min_key"
        )
        return stats.select(lit(table.name).alias("table_name"), "*")

    return union_all(map(audit_table, tables))


def run_sql(
    spark: SparkSession,
    star: Star,
    statement: str,
    parameters: Mapping[str, object],
    views: Sequence[Callable[[Star], DataFrame]] = (),
) -> DataFrame:
    """Register a star's tables as temp views under their unqualified names and run a statement.

    ``views`` are predefined joins, registered under their function names. Parameter values are
    bound to ``:name`` markers, never interpolated into the SQL.
    """
    for table, df in star.items():
        df.createOrReplaceTempView(table.name)
    for view in views:
        # Building a view may sample its tables for hot keys, so skip views the statement doesn't use.
        if view.__name__ in statement.lower():
            view(star).createOrReplaceTempView(view.__name__)
    return spark.sql(statement, args=dict(parameters))
