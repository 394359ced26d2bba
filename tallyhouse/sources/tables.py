"""Four table abstractions over plain Parquet directories, one per write pattern.

``PartitionedTable`` overwrites partitions in place. The other three never modify committed data:
each write goes to a new ``commit=N`` directory, which becomes visible only once its commit marker
exists. An interrupted write therefore leaves either the old or the new version of the table. Each
table assumes a single writer at a time.

Plain Parquet supports neither atomic overwrites nor ``MERGE``, and the jobs need both. To migrate
to a table format that supports them, only these classes need to be replaced.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import BooleanType, DateType, LongType, StructType

from tallyhouse.frames import empty_frame, prevent_inlining, join_null_safe, union_all
from tallyhouse.functions.dates import month_start, utc_day
from tallyhouse.schema import build_schema
from tallyhouse.sources import files
from tallyhouse.sources.buckets import Buckets
from tallyhouse.sources.scratch import materialize

COMMIT = "commit"
DELETED = "is_removed"
MONTH = "month"
_COMMIT_MARKER = "_COMMITTED"


def month_column(rows: DataFrame, name: str) -> Column:
    """Return the UTC month of a date or timestamp column."""
    is_date = rows.schema[name].dataType == DateType()
    return month_start(name if is_date else utc_day(name)).alias(MONTH)


def _list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    entries = (name.partition("=") for name in files.list_names(spark, path))
    return [value for name, _, value in entries if name == column]


@dataclass
class _Table:
    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: Sequence[str] = ()

    @property
    def _partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _conformed(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the table's columns so that all of its files share one schema."""
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        return rows.select(*typed_cols, *extra_cols)

    def _writer(self, rows: DataFrame, gather: bool = True) -> DataFrameWriter:
        """Build a writer with the table's partitioning and sort order.

        With ``gather``, rows are first rebalanced by partition to avoid small files. Unlike hash
        repartitioning, rebalancing splits a skewed partition across as many tasks as it needs.
        """
        partition_cols = self._partitions
        if partition_cols and gather:
            rows = rows.hint("rebalance", *partition_cols)
        if self.sort_by:
            # Catalyst drops constant sort keys, and the writer then replaces the sort with its own.
            for name in partition_cols:
                rows = rows.withColumn(name, prevent_inlining(col(name)))
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        return writer.partitionBy(*partition_cols)


@dataclass
class PartitionedTable(_Table):
    """A table updated by overwriting whole partitions, such as one day.

    With ``shared_by``, every partition is subpartitioned by that column, and each subpartition can
    be overwritten independently.
    """

    shared_by: str | None = None

    @property
    def _partitions(self) -> list[str]:
        return (
            [self.partition_by, self.shared_by]
            if self.shared_by
            else [self.partition_by]
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def read_partitions(self, values: Iterable[date]) -> DataFrame:
        """Read the given partitions without listing the files of the others."""
        paths = self._existing_folders(values)
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def has_partition(self, value: date) -> bool:
        return bool(self._existing_folders([value]))

    def overwrite(self, rows: DataFrame) -> None:
        self._writer(self._conformed(rows)).parquet(self.path)

    def days(self, subpartition: str | None = None) -> list[date]:
        """List the existing date partitions, optionally only those containing ``subpartition``."""
        names = _list_partition_values(self.spark, self.path, self.partition_by)
        days = [date.fromisoformat(name) for name in sorted(names) if name[0].isdigit()]
        return [day for day in days if self._existing_folders([day], subpartition)]

    def replace_partitions(self, rows: DataFrame, clear: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``rows`` once all new files are written.

        Partitions in ``clear`` that got no rows are truncated last, so a failure loses no data.
        """
        paths = self._existing_folders(clear)
        old_files = {path: sorted(files.list_names(self.spark, path)) for path in paths}
        writer = self._writer(self._conformed(rows))
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        # Every write generates new file names, so an unchanged listing means no rows were written.
        self._empty(
            p for p in paths if sorted(files.list_names(self.spark, p)) == old_files[p]
        )

    def clear_partitions(
        self, values: Iterable[date], subpartition: str | None = None
    ) -> None:
        self._empty(self._existing_folders(values, subpartition))

    def _empty(self, paths: Iterable[str]) -> None:
        for path in paths:
            empty_df = empty_frame(self.spark, self.schema).drop(*self._partitions)
            empty_df.write.mode("overwrite").parquet(path)

    def _existing_folders(
        self, values: Iterable[date], subpartition: str | None = None
    ) -> list[str]:
        suffix = f"/{self.shared_by}={subpartition}" if subpartition else ""
        names = [
            f"{self.partition_by}={value}{suffix}" for value in sorted(set(values))
        ]
        return [
            f"{self.path}/{n}"
            for n in names
            if files.exists(self.spark, f"{self.path}/{n}")
        ]


@dataclass(frozen=True)
class Commit:
    """A completed write and the metadata recorded by its writer."""

    number: int
    path: str
    note: Mapping[str, object]


class _CommittedTable(_Table):
    def commits(self, before: int | None = None) -> Iterator[Commit]:
        """Return completed commits, newest first, optionally only those preceding ``before``."""
        return filter(None, map(self.finished, self._numbers(before)))

    def finished(self, number: int) -> Commit | None:
        """Return the commit with this number, or None if it is missing or incomplete."""
        marker = files.read_note(self.spark, f"{self._folder(number)}/{_COMMIT_MARKER}")
        return (
            None
            if marker is None
            else Commit(number, self._folder(number), json.loads(marker))
        )

    def latest(self, before: int | None = None) -> Commit | None:
        # Fast path: a stream finds its previous batch without listing every commit directory.
        return (before and self.finished(before - 1)) or next(
            self.commits(before), None
        )

    def next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0

    def _commit(
        self, write: Callable[[str], None], number: int | None, meta: Mapping
    ) -> None:
        """Write commit ``number`` (default: the next), unless an earlier attempt completed it."""
        is_next = number and self.finished(number - 1) and not self.finished(number)
        last_number = number - 1 if is_next else self.next_number() - 1
        if number is None:
            number = last_number + 1
        elif number == last_number:
            return
        elif number < last_number:
            raise ValueError(
                f"{self.path} already holds batch {last_number} and cannot take batch {number}; "
                "a stream's checkpoint and its tables must be kept together"
            )
        write(self._folder(number))
        files.write_note(
            self.spark, f"{self._folder(number)}/{_COMMIT_MARKER}", json.dumps(meta)
        )

    def _scan(self, numbers: Sequence[int], schema: StructType) -> DataFrame:
        schema = build_schema(schema, **{COMMIT: LongType()})
        if not numbers:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, numbers)).select(schema.names)

    def _numbers(self, before: int | None = None) -> list[int]:
        numbers = map(int, _list_partition_values(self.spark, self.path, COMMIT))
        return sorted(
            (n for n in numbers if before is None or n < before), reverse=True
        )

    def _folder(self, number: int) -> str:
        return f"{self.path}/{COMMIT}={number}"


class AppendTable(_CommittedTable):
    """An append-only table written in atomic batches."""

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows`` atomically. Retrying the same ``batch`` is a no-op."""
        self._commit(self._writer(self._conformed(rows)).parquet, batch, {})

    def read(self) -> DataFrame:
        # Only the newest directory can be uncommitted, since the next write overwrites it.
        return self._scan(self._numbers(before=self.next_number()), self.schema).drop(
            COMMIT
        )

    def read_batch(self, batch: int) -> DataFrame:
        return self._scan([batch], self.schema).drop(COMMIT)


class SnapshotTable(_CommittedTable):
    """A table that is replaced either in full or from a given date partition onward."""

    def publish(
        self,
        rows: DataFrame,
        since: date | None = None,
        batch: int | None = None,
        **meta: object,
    ) -> None:
        """Publish ``rows`` as the new snapshot, preserving any partitions before ``since``."""
        writer = self._writer(self._conformed(rows), gather=False)
        self._commit(
            writer.parquet, batch, {**meta, "since": since and since.isoformat()}
        )

    def read(self, before: int | None = None) -> DataFrame:
        active_commits = self.shown(before)
        rows = self._scan(list(active_commits), self.schema)
        return rows.filter(self.visibility(active_commits)).drop(COMMIT)

    def shown(self, before: int | None = None) -> dict[int, str | None]:
        """Map each active commit to the first partition superseded by a newer commit, if any."""
        active_commits, cutoff = {}, None
        for commit in self.commits(before):
            since = commit.note["since"]
            if since is None or cutoff is None or since < cutoff:
                active_commits[commit.number] = cutoff
                cutoff = since
            if since is None:
                break
        return active_commits

    def visibility(self, active_commits: Mapping[int, str | None]) -> str:
        """Build the SQL partition predicate that selects the table's visible rows."""
        predicates = [
            f"`{COMMIT}` = {number}"
            + (f" AND {self.partition_by} < DATE'{end}'" if end else "")
            for number, end in active_commits.items()
        ]
        return " OR ".join(predicates) or "false"

    def partition_values(self, number: int) -> list[str]:
        return _list_partition_values(
            self.spark, self._folder(number), self.partition_by
        )

    def superseded(self) -> list[str]:
        """List directories new readers no longer use, for the retention policy to expire."""
        active_commits = self.shown()
        return [
            commit.path
            for commit in self.commits()
            if commit.number not in active_commits
        ]


@dataclass
class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Each upsert writes a delta layer that readers merge with the older layers. At ``max_layers`` it
    also compacts the newest layers, stopping at one that is larger than all newer layers combined.
    A large table is therefore rewritten only once its deltas have grown to the same size.

    Use ``bucketed`` for large tables whose key is never null. The base layer is then bucketed, so
    neither reads nor lookups shuffle it. Alternatively, set ``month_of`` to a date or timestamp
    column. Layers are then partitioned by its ``MONTH`` and sorted by key, so lookups scan only
    the months they need.
    """

    key: Sequence[str] = ()
    bucketed: bool = False
    max_layers: int = 16
    month_of: str | None = None

    def __post_init__(self) -> None:
        if self.month_of:
            self.partition_by, self.sort_by = MONTH, self.key

    def upsert(self, rows: DataFrame, batch: int | None = None, **meta: object) -> None:
        """Upsert ``rows``, which must be unique by key, and delete those flagged ``DELETED``.

        ``rows`` is evaluated once. ``meta`` is committed with it and exposed through ``latest()``.
        """
        if DELETED not in rows.columns:
            rows = rows.withColumn(DELETED, lit(False))
        rows = self._conformed(rows, DELETED)
        if self.month_of:
            rows = rows.select("*", month_column(rows, self.month_of))
        layers = self._layers(batch)
        buckets = self.buckets(batch)
        num_to_compact = self._layers_to_take_in(layers)
        retained = layers[num_to_compact:]
        if num_to_compact:
            rows = materialize(rows, "upserts", self.spark)
            compacted = self._stack(
                layers[:num_to_compact], None if retained else buckets
            )
            rows = self._uncovered(compacted, rows).unionByName(rows)
        if not retained:
            rows = rows.filter(~col(DELETED))
        if self.bucketed and not retained:
            buckets = Buckets.lasting(self.spark, *self.key)
            write = partial(buckets.write, rows)
        else:
            write = self._writer(rows, gather=False).parquet
        self._commit(
            write,
            batch,
            {**meta, "below": retained, "buckets": buckets and buckets.count},
        )

    def replace(self, rows: DataFrame, scope: Column) -> None:
        """Upsert ``rows`` and, in the same commit, delete all other rows that match ``scope``."""
        if self.latest():
            rows = materialize(
                rows.withColumn(DELETED, lit(False)), "replacement", self.spark
            )
            deletes = self._uncovered(self.read().filter(scope), rows).withColumn(
                DELETED, lit(True)
            )
            rows = union_all([rows, deletes])
        self.upsert(rows)

    def accumulate(self, increments: DataFrame, batch: int | None = None) -> None:
        """Add the measures in ``increments`` to the stored totals. Duplicate keys are summed."""
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in self.schema.fields
            if field.name not in self.key
        ]
        existing = self.lookup(increments.select(*self.key).distinct(), batch)
        combined = existing.unionByName(increments.select(self.schema.names))
        self.upsert(combined.groupBy(*self.key).agg(*sums), batch)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows or, with ``before``, the rows as of the start of that batch."""
        return self._present(self._stack(self._layers(before), self.buckets(before)))

    def lookup(
        self,
        keys: DataFrame,
        before: int | None = None,
        *conditions: Column,
        parts: Sequence[Column] = (),
    ) -> DataFrame:
        """Like ``read``, but return only rows that match ``keys`` on the key columns it contains.

        ``conditions`` are extra join conditions. ``parts`` are mutually exclusive scan filters,
        defaulting to the months in ``keys``. Both are evaluated on every stored version of a row,
        so if they match one version they must also match all newer versions and its tombstone.
        """
        if not parts and self.month_of in set(self.key) & set(keys.columns):
            months = keys.select(month_column(keys, self.month_of)).distinct().collect()
            parts = [col(MONTH).isNull() | col(MONTH).isin([row[0] for row in months])]

        def filter_rows(rows: DataFrame) -> DataFrame:
            rows = (
                union_all(rows.filter(predicate) for predicate in parts)
                if parts
                else rows
            )
            return self._match(rows, keys, "left_semi", *conditions)

        return self._present(
            self._stack(self._layers(before), self.buckets(before), filter_rows)
        )

    def written_by(self, batch: int) -> DataFrame:
        """Read the rows in one batch's files: all of its upserts, plus any rows it compacted."""
        return self._present(self._scan([batch], self._layer_schema))

    def buckets(self, before: int | None = None) -> Buckets | None:
        """Return the base layer's bucket spec, or None if it is not bucketed."""
        latest = self.latest(before)
        num_buckets = latest and latest.note["buckets"]
        return Buckets(self.key, num_buckets) if num_buckets else None

    def superseded(self) -> list[str]:
        """List directories needed by neither new readers nor a retry of the last batch."""
        commits = list(self.commits())
        referenced = {
            n for commit in commits[:2] for n in (commit.number, *commit.note["below"])
        }
        return [commit.path for commit in commits if commit.number not in referenced]

    @property
    def _layer_schema(self) -> StructType:
        month_field = {MONTH: DateType()} if self.month_of else {}
        return build_schema(self.schema, **{DELETED: BooleanType()}, **month_field)

    def _layers(self, before: int | None) -> list[int]:
        """Return the commit numbers of the active layers, newest first."""
        latest = self.latest(before)
        return [latest.number, *latest.note["below"]] if latest else []

    def _layers_to_take_in(self, layers: Sequence[int]) -> int:
        if len(layers) < self.max_layers:
            return 0
        sizes = [
            files.size_in_bytes(self.spark, self._folder(number)) for number in layers
        ]
        return next(
            (n for n in range(2, len(sizes)) if sizes[n] > sum(sizes[:n])), len(sizes)
        )

    def _stack(
        self,
        layers: Sequence[int],
        buckets: Buckets | None,
        filter_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Merge ``layers`` into the latest row per key. ``buckets`` describes the oldest layer."""
        if buckets:
            base = buckets.read(
                self.spark, self._folder(layers[-1]), self._layer_schema
            )
        else:
            base = self._scan(layers[-1:], self._layer_schema).drop(COMMIT)
        if len(layers) <= 1:
            return filter_rows(base)
        deltas = filter_rows(self._scan(layers[:-1], self._layer_schema))
        unchanged = self._uncovered(filter_rows(base), deltas)
        if len(layers) > 2:
            value_cols = [name for name in base.columns if name not in self.key]
            latest = max_by(struct(*value_cols), COMMIT).alias("topmost")
            deltas = (
                deltas.groupBy(*self.key).agg(latest).select(*self.key, "topmost.*")
            )
        return unchanged.unionByName(deltas.drop(COMMIT))

    def _uncovered(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return self._match(base, updates.select(*self.key), "left_anti")

    def _match(
        self, rows: DataFrame, keys: DataFrame, how: str, *conditions: Column
    ) -> DataFrame:
        join_keys = [name for name in self.key if name in keys.columns]
        # A null-safe join hashes different expressions than the bucketing, forcing another shuffle.
        if self.bucketed and not conditions:
            return rows.join(keys, join_keys, how)
        return join_null_safe(rows, keys, join_keys, how, *conditions)

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col(DELETED)).select(self.schema.names)


def difference(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes that turn ``old`` into ``new``, omitting unchanged rows."""
    values = struct(*[name for name in new.columns if name not in key])
    before = old.select(*key, values.alias("old"))
    after = new.select(*key, values.alias("new"))
    changed = before.join(after, list(key), "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed.select(*key, "new.*", col("new").isNull().alias(DELETED))
