"""A transactional store of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, called a *part*. A job commits by adding a numbered
commit file that lists each table's parts, and readers use the latest commit file. A failed job
leaves only unreferenced directories, and nothing is ever overwritten or deleted.

Concurrency control is optimistic. A commit is rejected only if another job has changed a table or
mark that the transaction used, in which case the job can be retried.

Rows of a withdrawn load remain in their files until compaction and are filtered out on read.
"""

from __future__ import annotations

import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, lit

from ledgermill.functions.dates import row_period
from ledgermill.operators.relational import join_null_safe, top_k_per_group, union_all
from ledgermill.runtime import make_scratch_path
from ledgermill.schemas import WITHDRAWN_LOADS, Table
from ledgermill.sources.filesystem import HadoopFolder
from ledgermill.sources.layout import (
    bucketed_ddl,
    bucket_filter,
    month_filter,
    prefilter_by_account_month,
    write_folder,
)

log = logging.getLogger(__name__)

# Mark holding the last commit whose withdrawn loads have been purged from the data files.
PURGE_WATERMARK = "purged_through"


class ConcurrentWriteError(RuntimeError):
    """Raised when a concurrent job changed a table or mark that this transaction used."""


@dataclass(frozen=True)
class TablePart:
    """One data directory of a table, and the commit version that added it.

    ``months`` are the periods for which the part is current. ``is_trimmed`` means it also contains
    stale rows for months overwritten by a later part, which is flagged ``is_replacement``.
    ``is_foreign`` means its rows came from an external system. If ``revision`` is above 0, its rows
    supersede earlier rows with the same key.
    """

    path: str
    version: int
    months: Collection[int] = ()
    is_trimmed: bool = False
    is_replacement: bool = False
    is_bucketed: bool = False
    is_adopted: bool = False
    is_foreign: bool = False
    revision: int = 0


class Snapshot:
    """A read-only view of all tables in a store as of one commit."""

    def __init__(self, store: Store, version: int, commit: dict):
        self.store = store
        self.version = version
        self._schemas: dict[str, str] = dict(commit.get("schemas", {}))
        self._marks: dict[str, int] = dict(commit.get("marks", {}))
        self._parts = {
            name: [TablePart(**part) for part in parts]
            for name, parts in commit.get("parts", {}).items()
        }

    def mark(self, name: str, default: int = 0) -> int:
        """Return a mark: an integer committed with the tables, such as the last ID or batch ID."""
        return self._marks.get(name, default)

    def parts(self, table: Table, after: int = 0) -> list[TablePart]:
        """Return the table's parts, optionally only those committed after version ``after``."""
        return [
            part for part in self._parts.get(table.name, []) if part.version > after
        ]

    def folders_in_use(self) -> set[str]:
        """Return the directories this snapshot references. Retention may expire other parts."""
        return {
            self._location(part) for parts in self._parts.values() for part in parts
        }

    def read(
        self,
        table: Table,
        months: Collection[int] | None = None,
        after: int = 0,
        buckets: Collection[int] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows, optionally limited to ``months`` or to later commits.

        ``buckets`` prunes most rows of other accounts, and ``near`` prunes most rows outside its
        accounts and months before any shuffle. Both filters are approximate.
        """
        parts = self.parts(table, after)
        filters = (months, buckets, near)
        df = self._visible(
            table, [part for part in parts if not part.revision], *filters
        )
        if not (revision_parts := [part for part in parts if part.revision]):
            return df
        revisions_df = self.read_parts(
            _get_revision_table(table), revision_parts, *filters
        )
        is_live = ~col("is_removed")
        if near is not None:
            # So few rows remain that ranking them all is cheaper than scanning the revisions twice.
            base_df = df.withColumns({"revision": lit(0), "is_removed": lit(False)})
            return (
                _get_latest_revisions(table, base_df.union(revisions_df))
                .filter(is_live)
                .select(*table.columns)
            )
        unchanged_df = join_null_safe(
            df, revisions_df.select(*table.key), table.key, "left_anti"
        )
        return unchanged_df.union(
            _get_latest_revisions(table, revisions_df)
            .filter(is_live)
            .select(*table.columns)
        )

    def read_ever_written(
        self, table: Table, *filters: Collection | DataFrame | None
    ) -> DataFrame:
        """Read a table's base rows and all their revisions, filtered as in ``read_parts``."""
        parts = self.parts(table)
        base_df = self.read_parts(
            table, [part for part in parts if not part.revision], *filters
        )
        revision_parts = [part for part in parts if part.revision]
        revisions_df = self.read_parts(
            _get_revision_table(table), revision_parts, *filters
        )
        return base_df.union(revisions_df.select(*table.columns))

    def read_revisions(
        self, table: Table, revision_parts: list[TablePart]
    ) -> DataFrame:
        """Read the latest record per key in ``revision_parts``, with ``is_removed`` tombstones.

        Keys must be unique within each part, because a single part is read without deduplication.
        """
        revisions_df = self.read_parts(_get_revision_table(table), revision_parts)
        latest_df = (
            _get_latest_revisions(table, revisions_df)
            if len(revision_parts) > 1
            else revisions_df
        )
        return latest_df.select(*table.columns, "is_removed")

    def read_parts(
        self,
        table: Table,
        parts: list[TablePart],
        months: Collection[int] | None = None,
        buckets: Collection[int] | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the given parts as written, including rows since superseded or withdrawn."""
        scan_groups = defaultdict(list)
        for part in parts:
            selected_months = frozenset(part.months).intersection(
                part.months if months is None else months
            )
            if months is None or selected_months:
                is_full_scan = not part.is_trimmed and len(selected_months) == len(
                    part.months
                )
                layout = part.is_adopted, part.is_bucketed, part.revision > 0
                scan_groups[layout, None if is_full_scan else selected_months].append(
                    part
                )
        dfs = [
            self._scan(table, group, group_months, buckets)
            for (_, group_months), group in scan_groups.items()
        ]
        if not dfs:
            return table.empty(self.store.spark)
        return (
            union_all(dfs)
            if near is None
            else prefilter_by_account_month(union_all(dfs), near, buckets)
        )

    def _visible(
        self,
        table: Table,
        parts: list[TablePart],
        *filters: Collection | DataFrame | None,
    ) -> DataFrame:
        df = self.read_parts(table, parts, *filters)
        if not table.by_load or not parts:
            return df
        after_version = max(
            self.mark(PURGE_WATERMARK), min(part.version for part in parts) - 1
        )
        if not self.parts(WITHDRAWN_LOADS, after=after_version):
            return df
        withdrawn_df = self.read(WITHDRAWN_LOADS, after=after_version).select("load_id")
        return df.join(withdrawn_df, "load_id", "anti").selectExpr(*table.columns)

    def _scan(
        self,
        table: Table,
        parts: list[TablePart],
        months: Collection[int] | None,
        buckets: Collection[int] | None,
    ) -> DataFrame:
        is_adopted = parts[0].is_adopted
        is_bucketed = parts[0].is_bucketed
        reader = self.store.spark.read.schema(
            bucketed_ddl(table) if is_bucketed else table.ddl
        )
        if not is_adopted:
            reader = reader.option("basePath", f"{self.store.root}/{table.name}")
        df = reader.parquet(*map(self._location, parts))
        if is_adopted and table.complete:
            df = table.complete(df)
        if months is not None:
            df = df.filter(month_filter(months))
        if buckets is not None and is_bucketed:
            df = df.filter(bucket_filter(table, buckets))
        return df.selectExpr(*table.columns)

    def _location(self, part: TablePart) -> str:
        return part.path if part.is_adopted else f"{self.store.root}/{part.path}"


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, which others cannot see until it commits."""

    def __init__(self, store: Store, version: int, commit: dict):
        super().__init__(store, version, commit)
        self.is_changed = False
        self._base = Snapshot(store, version - 1, commit)
        self._used_tables: set[str] = set()
        self._used_marks: set[str] = set()
        self._own_marks: set[str] = set()

    def mark(self, name: str, default: int = 0) -> int:
        self._used_marks.add(name)
        return super().mark(name, default)

    def parts(self, table: Table, after: int = 0) -> list[TablePart]:
        self._used_tables.add(table.name)
        return super().parts(table, after)

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        self._used_tables.add(table.name)
        self._parts.setdefault(table.name, [])
        if table.name not in self._schemas:
            self._schemas[table.name] = table.ddl
            self.is_changed = True

    def set_mark(self, name: str, value: int) -> None:
        """Set a mark, which is committed atomically with the tables."""
        self._used_marks.add(name)
        if self._marks.get(name) != value:
            self._marks[name] = value
            self.is_changed = True

    def mark_this_commit(self, name: str) -> None:
        """Set a mark to this transaction's final commit version."""
        self._own_marks.add(name)
        self.set_mark(name, self.version)

    def append(
        self, table: Table, df: DataFrame, months: Collection[int] = ()
    ) -> DataFrame:
        """Append ``df`` and return the written rows. Passing ``months`` avoids an extra scan."""
        part = replace(self._write(table, df), months=sorted(months))
        written_df = self.read_parts(table, [part])
        if table.by_month and not months:
            periods = written_df.select(row_period()).distinct().collect()
            part = replace(part, months=sorted(period for (period,) in periods))
        self._add(table, part)
        return written_df

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        months: Collection[int] = (),
        outdated: DataFrame | None = None,
    ) -> None:
        """Upsert ``df`` by key without rewriting other rows. Its rows must fall within ``months``.

        ``outdated`` rows are deleted unless ``df`` has a row with the same key.
        """
        revision = max((part.revision + 1 for part in self.parts(table)), default=0)
        df = table.conform(df).withColumn("is_removed", lit(False))
        if revision and outdated is not None:
            tombstones_df = outdated.select(
                *{*table.key, *(("year", "month") if months else ())}
            )
            df = df.unionByName(tombstones_df.withColumn("is_removed", lit(True)), True)
            df = top_k_per_group(df, table.key, ["is_removed"], 1, "place")
        target_table = _get_revision_table(table) if revision else table
        part = self._write(target_table, df.withColumn("revision", lit(revision)))
        self._add(table, replace(part, months=sorted(months), revision=revision))

    def remove_rows(self, table: Table, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df``, rewriting only the affected months of each part."""
        parts = self.parts(table)
        if not parts:
            return
        part_dfs = (self.read_parts(table, [part]) for part in parts)
        indexed_df = union_all(
            df.withColumn("place", lit(i)) for i, df in enumerate(part_dfs)
        )
        periods = collect_set(row_period() if table.by_month else lit(None).cast("int"))
        months_by_part = dict(
            indexed_df.join(keys_df, keys_df.columns, "semi")
            .groupBy("place")
            .agg(periods)
            .collect()
        )
        self._parts[table.name] = []
        for part_index, part in enumerate(parts):
            if (months := months_by_part.get(part_index)) is None:
                self._parts[table.name].append(part)
                continue
            df = self.read_parts(table, [part], months or None).join(
                keys_df, keys_df.columns, "anti"
            )
            metadata = {
                "version": part.version,
                "is_foreign": part.is_adopted or part.is_foreign,
            }
            self._parts[table.name] += _exclude_months([part], months)
            self._add(
                table,
                replace(self._write(table, df), months=sorted(months), **metadata),
            )

    def replace_months(
        self, table: Table, df: DataFrame, months: Collection[int]
    ) -> None:
        """Overwrite the given months of the table with the rows of ``df`` in those months."""
        new_part = self._write(table, df.filter(month_filter(months)))
        self._parts[table.name] = _exclude_months(self.parts(table), months)
        self._add(table, replace(new_part, months=sorted(months), is_replacement=True))

    def merge_parts(self, table: Table, versions: range) -> None:
        """Compact the non-adopted parts added in ``versions``, if there is more than one."""
        parts = self.parts(table)
        candidates = [
            part for part in parts if part.version in versions and not part.is_adopted
        ]
        if len(candidates) > 1:
            self.cluster(table, candidates)

    def cluster(self, table: Table, parts: list[TablePart]) -> None:
        """Compact ``parts`` into one clustered part that inherits their latest version."""
        merged_part = self._write(table, self._visible(table, parts), clustered=True)
        paths = {part.path for part in parts}
        self._parts[table.name] = [
            part for part in self.parts(table) if part.path not in paths
        ]
        self._add(table, _inherit_part_metadata(merged_part, parts))

    def merge_revisions(self, table: Table) -> None:
        """Compact revised data to its current rows, inheriting the latest revision's version."""
        if revision_parts := [part for part in self.parts(table) if part.revision]:
            months = {period for part in revision_parts for period in part.months}
            current_df = self.read(table, months if table.by_month else None)
            merged_part = self._write(table, current_df, clustered=True)
            self._parts[table.name] = _exclude_months(self.parts(table), months)
            self._add(table, _inherit_part_metadata(merged_part, revision_parts))

    def adopt(self, table: Table, path: str, months: Collection[int] = ()) -> None:
        """Register existing Parquet files as a table part, without copying or modifying them."""
        location = HadoopFolder(self.store.spark, path).path
        if all(part.path != location for part in self.parts(table)):
            self._add(
                table,
                TablePart(location, self.version, sorted(months), is_adopted=True),
            )

    def follow(self, other: Snapshot) -> None:
        """Rebase onto the concurrent commit ``other``, raising if it changed anything used here."""
        base, version = self._base, other.version + 1
        conflicts = [
            n for n in self._used_tables if other._parts.get(n) != base._parts.get(n)
        ]
        conflicts += [
            n for n in self._used_marks if other._marks.get(n) != base._marks.get(n)
        ]
        if conflicts:
            raise ConcurrentWriteError(
                f"Another job changed {', '.join(sorted(conflicts))}"
            )

        def rebase_part(part: TablePart) -> TablePart:
            return (
                replace(part, version=version) if part.version == self.version else part
            )

        tables = self._used_tables & {*self._parts}
        marks = self._used_marks & {*self._marks}
        self._parts = other._parts | {
            n: list(map(rebase_part, self._parts[n])) for n in tables
        }
        self._marks = other._marks | {name: self._marks[name] for name in marks}
        self._marks |= dict.fromkeys(self._own_marks, version)
        self._schemas = other._schemas | self._schemas
        self._base, self.version = other, version

    def as_commit(self) -> dict:
        """Return the contents of this transaction's commit file."""
        parts = {
            name: [asdict(part) for part in parts]
            for name, parts in self._parts.items()
        }
        return {"schemas": self._schemas, "marks": self._marks, "parts": parts}

    def _write(self, table: Table, df: DataFrame, clustered: bool = False) -> TablePart:
        path = f"{table.name}/part=v{self.version}-{uuid.uuid4().hex}"
        write_folder(table, df, f"{self.store.root}/{path}", clustered)
        return TablePart(path, self.version, is_bucketed=table.by_account)

    def _add(self, table: Table, part: TablePart) -> None:
        self.create(table)
        self._parts[table.name].append(part)
        self.is_changed = True


class Store:
    """The tables and commit log under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = HadoopFolder(spark, root).path
        self._commits = HadoopFolder(spark, f"{self.root}/_commits")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "store"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot as of ``version``, defaulting to the latest commit."""
        version = self._newest_version() if version is None else version
        return Snapshot(self, version, self._read_commit(version))

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes made in the ``with`` block, or none of them if it raises."""
        latest_version = self._newest_version()
        transaction = Transaction(
            self, latest_version + 1, self._read_commit(latest_version)
        )
        yield transaction
        while transaction.is_changed:
            try:
                filename = _format_commit_filename(transaction.version)
                self._commits.create_json(filename, transaction.as_commit())
                return
            except FileExistsError:
                if (latest_snapshot := self.snapshot()).version < transaction.version:
                    raise
                transaction.follow(latest_snapshot)

    def _read_commit(self, version: int) -> dict:
        return (
            self._commits.read_json(_format_commit_filename(version)) if version else {}
        )

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions have no gaps, so no listing."""
        version, step = 0, 1
        while step:
            if self._commits.exists(_format_commit_filename(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def retry_on_conflict[T](job: Callable[[], T], max_attempts: int = 5) -> T:
    """Run an idempotent job, retrying on commit conflicts for up to ``max_attempts`` attempts."""
    for _ in range(max_attempts - 1):
        try:
            return job()
        except ConcurrentWriteError as error:
            log.warning("%s; trying again", error)
    return job()


def _get_revision_table(table: Table) -> Table:
    """Return the table definition for revisions, unpartitioned as they are small and frequent."""
    columns = {**table.columns, "revision": "int", "is_removed": "boolean"}
    return replace(table, columns=columns, folders=None)


def _get_latest_revisions(table: Table, revisions_df: DataFrame) -> DataFrame:
    return top_k_per_group(
        revisions_df, table.key, [desc("revision"), "is_removed"], 1, "age"
    )


def _exclude_months(parts: list[TablePart], months: Collection[int]) -> list[TablePart]:
    """Remove ``months`` from each part, dropping any part left with no months."""
    remaining_parts = []
    for part in parts:
        if remaining_months := sorted(set(part.months).difference(months)):
            is_trimmed = part.is_trimmed or len(remaining_months) < len(part.months)
            remaining_parts.append(
                replace(part, months=remaining_months, is_trimmed=is_trimmed)
            )
    return remaining_parts


def _inherit_part_metadata(merged_part: TablePart, parts: list[TablePart]) -> TablePart:
    months = sorted({period for part in parts for period in part.months})
    version = max(part.version for part in parts)
    is_foreign = any(part.is_adopted or part.is_foreign for part in parts)
    return replace(merged_part, version=version, months=months, is_foreign=is_foreign)


def _format_commit_filename(version: int) -> str:
    return f"{version:012d}.json"
