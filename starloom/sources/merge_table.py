"""Merge-on-read tables with crash-safe upserts whose cost is proportional to the batch size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.operators.conform import conform_to_schema
from starloom.sources import filesystem
from starloom.sources.layout import build_parquet_writer
from starloom.sources.manifest import Manifest
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, ScratchScope
from starloom.sources.tables import Table
from starloom.sources.warehouse import Warehouse

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]

# Above this count, deltas are compacted into one. The base is kept unless they have outgrown it.
MAX_DELTAS = 16


class _Segment(NamedTuple):
    folder: int
    rows: int
    added: int = 0


@dataclass(frozen=True)
class MergeTable:
    """A warehouse table stored as a base segment plus delta segments that replace rows by key.

    A merge writes one delta and then commits it to a manifest, which makes it atomic. Readers, and
    the view registered under the table's catalog name, resolve each ``merge_key`` from the latest
    segment that contains it. The base is rewritten only when the deltas have outgrown it, which
    keeps amortized write amplification constant. Insert-heavy deltas may accumulate up to
    `MAX_DELTAS` first. Directories dropped from the manifest are reused by later writes, so
    readers should not keep a DataFrame across merges.
    """

    warehouse: Warehouse
    table: Table

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first commit."""
        segments = self._parts()
        return (
            self.warehouse.spark.sql(self._current_rows(segments))
            if segments
            else self._empty()
        )

    def read_all_versions(self) -> DataFrame:
        """Read both current and superseded rows, avoiding a join when stale rows are acceptable."""
        paths = [self._folder(segment.folder) for segment in self._parts()]
        reader = self.table.reader(self.warehouse.spark)
        return reader.parquet(*paths) if paths else self._empty()

    def reload(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Readers see the previous snapshot until the commit."""
        self._commit(
            [self._write(conform_to_schema(rows, self.table.schema), laid_out=True)]
        )

    def merge(
        self, changes: DataFrame, merge_fn: MergeFn | None = None, *, added: int = 0
    ) -> None:
        """Upsert ``changes``, replacing all rows with the same merge key. Keys must not be null.

        With ``merge_fn``, the rows written for those keys are ``merge_fn(existing_rows, changes)``,
        and keys missing from its result are deleted. ``changes`` may be evaluated several times.

        ``added`` is the number of changes, if known, whose keys have never been in the table. It
        only affects when compaction runs.
        """
        key_columns = list(self.table.merge_key)
        segments = self._parts()
        if segments and not merge_fn:
            self._add_delta(self._as_delta(changes), added)
            return
        sort_column = self.table.lookup_keys[0]
        lower_bound, upper_bound = changes.agg(
            F.min(sort_column), F.max(sort_column)
        ).first()
        if lower_bound is None:
            return
        changed_keys = changes.select(key_columns).distinct()
        with ScratchScope(self.warehouse.spark):
            rows = changes
            if merge_fn:
                existing_in_range = self.read().filter(
                    col(sort_column).between(lower_bound, upper_bound)
                )
                rows = merge_fn(
                    existing_in_range.join(changed_keys, key_columns, "left_semi"),
                    changes,
                )
            if segments:
                self._add_delta(
                    changed_keys.join(self._as_delta(rows), key_columns, "left"), added
                )
            else:
                self.reload(rows)

    def _as_delta(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.table.schema).withColumn(
            "_present", lit(True)
        )

    def _add_delta(self, rows: DataFrame, added: int) -> None:
        delta = self._write(rows)._replace(added=added)
        if delta.rows:
            self._commit([*self._parts(), delta])
            self._compact_if_due()

    def _compact_if_due(self) -> None:
        base, *deltas = self._parts()
        changed_count = sum(delta.rows for delta in deltas)
        added_count = sum(delta.added for delta in deltas)
        is_mostly_stale = (
            len(deltas) > 1 and changed_count - added_count > base.rows + added_count
        )
        has_too_many_deltas = len(deltas) > MAX_DELTAS
        if is_mostly_stale or (has_too_many_deltas and changed_count > base.rows):
            self.reload(self.read())
        elif has_too_many_deltas:
            self._commit(
                [base, self._write(self.warehouse.spark.sql(self._newest(deltas)))]
            )

    def _empty(self) -> DataFrame:
        return self.warehouse.spark.createDataFrame([], self.table.schema).limit(0)

    def _folder(self, number: int) -> str:
        return f"{self.warehouse.location(self.table)}/part-{number}"

    def _scan(self, segment: _Segment) -> str:
        location = filesystem.qualify_path(
            self.warehouse.spark, self._folder(segment.folder)
        )
        return f"parquet.`{location.replace('`', '``')}`"

    def _numbered(self, deltas: Sequence[_Segment]) -> str:
        scans = (
            f"SELECT *, {i} AS _delta FROM {self._scan(delta)}"
            for i, delta in enumerate(deltas)
        )
        return " UNION ALL ".join(scans)

    def _newest(self, deltas: Sequence[_Segment]) -> str:
        rank_expr = f"rank() OVER (PARTITION BY {', '.join(self.table.merge_key)} ORDER BY _delta DESC)"
        ranked_sql = f"SELECT *, {rank_expr} AS _age FROM ({self._numbered(deltas)})"
        return f"SELECT * EXCEPT (_delta, _age) FROM ({ranked_sql}) WHERE _age = 1"

    def _current_rows(self, segments: Sequence[_Segment]) -> str:
        (base, *deltas), columns = segments, ", ".join(self.table.schema.names)
        base_sql = f"SELECT {columns} FROM {self._scan(base)}"
        if not deltas:
            return base_sql
        key_columns = ", ".join(self.table.merge_key)
        delta_sql = f"SELECT {columns} FROM ({self._newest(deltas)}) WHERE _present"
        if not base.rows:
            return delta_sql
        return f"{base_sql} ANTI JOIN ({self._numbered(deltas)}) USING ({key_columns}) UNION ALL {delta_sql}"

    @property
    def _manifest(self) -> Manifest:
        return Manifest(
            self.warehouse.spark, f"{self.warehouse.location(self.table)}/_manifest"
        )

    def _parts(self) -> list[_Segment]:
        return [_Segment(*entry) for entry in self._manifest.read() or []]

    def _write(self, rows: DataFrame, laid_out: bool = False) -> _Segment:
        used_numbers = {segment.folder for segment in self._parts()}
        number = next(number for number in count() if number not in used_numbers)
        writer = (
            build_parquet_writer(rows, self.table)
            if laid_out
            else rows.write.format("parquet")
        )
        writer.options(**COMPACT_PARQUET_OPTIONS).mode("overwrite").save(
            self._folder(number)
        )
        written = self.table.reader(self.warehouse.spark).parquet(self._folder(number))
        return _Segment(number, written.count())

    def _commit(self, segments: Sequence[_Segment]) -> None:
        self._manifest.commit(segments)
        self.warehouse.register_view(self.table, self._current_rows(segments))
