"""Table storage: file layout, partitioning, and full or partition-level overwrites."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from wattloom.concurrency import map_concurrently
from wattloom.functions.clock import format_month
from wattloom.operators.late_data import KEY_BROADCAST_BYTES, all_but
from wattloom.operators.sizing import get_bucket_count, small_splits, get_task_count
from wattloom.operators.skew import estimate_size_bytes, fits_broadcast
from wattloom.sources.files import Folder
from wattloom.sources.journal import Journal

log = logging.getLogger(__name__)

DEFAULT_FORMAT = "parquet"

# Updates rewrite whole partitions, so their disk cost scales with the compressed file size.
COMPRESSION = "zstd"

# With too few shuffle partitions, several table partitions would hash to one write task. AQE coalesces the empty ones.
MIN_WRITE_SLOTS = 128

# Partitions count as fragmented once their file count reaches this multiple of what their size requires.
MAX_FILE_SURPLUS = 4
TARGET_FILE_BYTES = 128 << 20

JOURNAL_DIR = "_journal"
COMPLETE_ENTRY = "complete"
OBSOLETE_ENTRY = "obsolete"
CHANGE_PREFIX = "change-"
OPEN_DAY_PARTITION = "open"

Version = list[str | int | None]


class Table:
    """A directory of data files with a fixed schema, and a journal that records whether the write completed.

    The schema is never inferred, so IDs such as ``007`` remain strings and an empty table is readable.
    A partition name is its values joined with slashes; the first value alone selects all of its subpartitions.
    """

    partition_columns: tuple[str, ...] = ()

    # Internal columns that are stored to support later updates and are hidden from readers.
    private_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        table_format: str = DEFAULT_FORMAT,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.format = table_format
        self.journal = Journal(spark, f"{path}/{JOURNAL_DIR}")

    @property
    def is_complete(self) -> bool:
        """False if the table was never written or its last full overwrite was interrupted."""
        return COMPLETE_ENTRY in self.journal

    @property
    def version(self) -> Version:
        """The edition ID, regenerated on every full overwrite, and the number of changes recorded since."""
        return [
            self.journal.facts(COMPLETE_ENTRY).get("edition"),
            self.journal.count(CHANGE_PREFIX),
        ]

    @property
    def state(self) -> dict[str, Any]:
        """The metadata from the last full overwrite, with later changes applied."""
        latest_change = self.journal.facts(
            f"{CHANGE_PREFIX}{self.journal.count(CHANGE_PREFIX)}"
        )
        return (
            latest_change["state"]
            if latest_change
            else self.journal.facts(COMPLETE_ENTRY)
        )

    def note_change(self, event: dict[str, Any] | None = None, **state: Any) -> None:
        """Update :attr:`state` and record an optional change ``event`` for downstream tables."""
        self.journal.record(
            f"{CHANGE_PREFIX}{self.journal.count(CHANGE_PREFIX) + 1}",
            event=event,
            state=self.state | state,
        )

    def events_since(self, version: Version | None) -> list[dict[str, Any]] | None:
        """Return the change events after an earlier :attr:`version`, or None if the table has been replaced since."""
        edition, change_count = self.version
        if not version or edition is None or version[0] != edition:
            return None
        events = (
            self.journal.facts(f"{CHANGE_PREFIX}{seq}")["event"]
            for seq in range(version[1] + 1, change_count + 1)
        )
        return [event for event in events if event]

    def create_if_absent(self) -> None:
        """Initialize an empty table for incremental writes, unless the directory holds a complete or partial table."""
        if not self.is_complete and set(Folder(self.spark, self.path).names()) <= {
            JOURNAL_DIR
        }:
            self._mark_complete()

    def read(self) -> DataFrame:
        """Read all rows, excluding private columns."""
        return self._scan().select(*self.schema.names).drop(*self.private_columns)

    def replace(
        self,
        rows: DataFrame,
        metrics: Sequence[Column] = (),
        *,
        shuffle: bool = True,
        **metadata: Any,
    ) -> dict[str, Any]:
        """Overwrite the whole table. Disable ``shuffle`` if each task's rows fall into only a few partitions.

        Returns:
            ``total_rows`` and the named aggregates in ``metrics``, observed during the write. They are stored
            in the journal together with ``metadata``.
        """
        self.journal.start_over()
        observation = Observation()
        writer = self._writer(
            rows, observation, [count("*").alias("total_rows"), *metrics], shuffle
        )
        writer.option("partitionOverwriteMode", "static").save(self.path)
        write_metrics = observation.get
        self._mark_complete(**metadata, **write_metrics)
        log.info("wrote %s: %s", self.path, write_metrics)
        return write_metrics

    def _scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all stored columns, optionally pruned to ``partitions`` without listing any other directory."""
        if not self.is_complete:
            raise FileNotFoundError(
                f"there is no completely written table at {self.path}"
            )
        reader = self.spark.read.format(self.format)
        if self.format == "delta":
            df = reader.load(self.path)
            columns = self.partition_columns
            prefixes = (
                concat_ws("/", *columns[: depth + 1]) for depth in range(len(columns))
            )
            return (
                df
                if partitions is None
                else df.filter(
                    reduce(or_, (prefix.isin(*partitions) for prefix in prefixes))
                )
            )
        derived_columns = [
            name for name in self.partition_columns if name not in self.schema.names
        ]
        reader = reader.schema(
            StructType(
                [
                    *self.schema,
                    *(StructField(name, StringType()) for name in derived_columns),
                ]
            )
        )
        if partitions is None:
            return reader.load(self.path)
        root = Folder(self.spark, self.path)
        partition_paths = [
            f"{self.path}/{folder}"
            for folder in map(self._folder_of, partitions)
            if folder in root
        ]
        return reader.option("basePath", self.path).load(partition_paths)

    def _folder_of(self, partition: str) -> str:
        return "/".join(
            f"{column}={value}"
            for column, value in zip(self.partition_columns, partition.split("/"))
        )

    def _overwrite_partition(self, partition: str, rows: DataFrame) -> None:
        """Overwrite one partition, including its subpartitions. ``rows`` must contain the partition columns."""
        partition_spec = dict(zip(self.partition_columns, partition.split("/")))
        if self.format == "delta":
            condition = " AND ".join(
                f"{column} = '{value}'" for column, value in partition_spec.items()
            )
            rows.write.option("replaceWhere", condition).save(
                self.path, self.format, "overwrite"
            )
        else:
            writer = rows.drop(*partition_spec).write.partitionBy(
                *self.partition_columns[len(partition_spec) :]
            )
            writer.option("compression", COMPRESSION).save(
                f"{self.path}/{self._folder_of(partition)}",
                self.format,
                "overwrite",
                partitionOverwriteMode="static",
            )

    def _writer(
        self,
        rows: DataFrame,
        observation: Observation,
        metrics: Sequence[Column],
        shuffle: bool = True,
    ) -> DataFrameWriter:
        rows = self._with_partition(rows)
        sorted_df = self._sorted(
            (self._distributed(rows) if shuffle else rows).observe(
                observation, *metrics
            )
        )
        writer = sorted_df.write.format(self.format).option("compression", COMPRESSION)
        return writer.mode("overwrite").partitionBy(*self.partition_columns)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names)

    def _distributed(self, rows: DataFrame) -> DataFrame:
        return rows

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows

    def _mark_complete(self, **metadata: Any) -> None:
        self.journal.record(COMPLETE_ENTRY, edition=uuid.uuid4().hex, **metadata)


class PartitionedTable(Table, ABC):
    """A table partitioned by derived columns, whose partitions can be overwritten individually.

    Rows are rebalanced before writing, so a large partition is split across many tasks and a
    small one produces a single file. Each file is sorted by the ``order`` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        sort_columns: Sequence[str],
        table_format: str = DEFAULT_FORMAT,
    ) -> None:
        super().__init__(spark, path, schema, table_format)
        self.order = list(sort_columns)

    @abstractmethod
    def partition_values(self) -> list[Column]:
        """Return the expressions that compute the partition columns."""

    def partition_of_row(self) -> Column:
        """Return an expression for a row's partition name."""
        return concat_ws("/", *self.partition_values())

    def partitions(self) -> list[str]:
        """List the names of the existing top-level partitions."""
        prefix = f"{self.partition_columns[0]}="
        return [
            name.removeprefix(prefix)
            for name in Folder(self.spark, self.path).names()
            if name.startswith(prefix)
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that ``rows`` fall into."""
        return sorted(
            name
            for (name,) in rows.select(self.partition_of_row()).distinct().collect()
        )

    def read_partitions(self, partitions: Collection[str] | None) -> DataFrame:
        """Read the given partitions, or all of them if None, including private columns."""
        return self._scan(partitions).select(*self.schema.names)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain rows with the given keys."""
        return self.read_partitions(None)

    def partitions_that_differ(self, old_df: DataFrame, new_df: DataFrame) -> list[str]:
        """Return the partitions in which two deduplicated DataFrames differ. Only checksums are shuffled."""
        union_df = old_df.select(*self.schema.names).union(
            new_df.select(*self.schema.names)
        )
        checksums_df = union_df.groupBy(self.partition_of_row()).agg(
            checksum(self.schema.names).alias("difference")
        )
        return sorted(
            name for name, _ in checksums_df.filter("difference <> 0").collect()
        )

    def rewrite(
        self, rows: DataFrame, partitions: Collection[str] = (), *, shuffle: bool = True
    ) -> int:
        """Overwrite the partitions that ``rows`` fall into, and truncate any of ``partitions`` that receive no rows.

        A failure during the final renames can leave some of these partitions missing, so the rows must be
        recomputable without them; otherwise use :meth:`revise`. Returns the number of rows written.
        """
        observation = Observation()
        metrics = [
            collect_set(concat_ws("/", *self.partition_columns)).alias("written"),
            count("*").alias("rows"),
        ]
        self._writer(rows, observation, metrics, shuffle).option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        self.empty(set(partitions).difference(observation.get["written"]))
        return observation.get["rows"]

    def splice(
        self,
        partitions: Collection[str],
        keys_df: DataFrame,
        replacements_df: DataFrame,
        *,
        shuffle: bool = True,
    ) -> None:
        """:meth:`rewrite` the given partitions, replacing the rows that match ``keys_df`` with ``replacements_df``.

        Only the replacements are shuffled; other rows are copied without a shuffle. That adds a file on each call, so a
        full shuffle compacts the partitions instead if they are fragmented or the keys are too large to broadcast.
        Disable ``shuffle`` if each task's replacements fall into only a few partitions.
        """
        existing_df = self.read_partitions(partitions)
        full_shuffle = self._needs_regrouping(
            existing_df, partitions
        ) or not fits_broadcast(keys_df, KEY_BROADCAST_BYTES)
        if shuffle and not full_shuffle:
            replacements_df = self._distributed(self._with_partition(replacements_df))
        merged_df = all_but(existing_df, keys_df).unionByName(
            replacements_df.select(*self.schema.names)
        )
        with small_splits(self.spark):
            self.rewrite(merged_df, partitions, shuffle=full_shuffle)

    def empty(self, partitions: Collection[str]) -> None:
        """Truncate the given partitions."""
        root = Folder(self.spark, self.path)
        map_concurrently(
            self.spark,
            [name for name in partitions if self._folder_of(name) in root],
            self._empty_partition,
        )

    def revise(
        self, partitions: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them, without data loss if the job is interrupted.

        The partitions are backed up first. :meth:`recover` restores them after a failure.
        """
        self.recover()
        backup = self._backup()
        backup.replace(self.read_partitions(partitions), partitions=list(partitions))
        self.rewrite(transform(backup.read()), partitions)
        backup.journal.record(OBSOLETE_ENTRY)

    def recover(self) -> None:
        """Roll back an interrupted :meth:`revise`, if there is one."""
        backup = self._backup()
        if backup.is_complete and OBSOLETE_ENTRY not in backup.journal:
            log.warning("undoing an interrupted revision of %s", self.path)
            self.rewrite(
                backup.read(), backup.journal.facts(COMPLETE_ENTRY)["partitions"]
            )
            backup.journal.record(OBSOLETE_ENTRY)

    def upsert(self, updates_df: DataFrame, key_columns: list[str]) -> None:
        """Insert ``updates_df``, replacing existing rows with the same key. The input must have one row per key."""
        updates_df = updates_df.select(*self.schema.names)
        self.create_if_absent()
        if partitions := self.partitions_of(updates_df):
            self.revise(
                partitions,
                lambda df: df.join(updates_df, key_columns, "left_anti").unionByName(
                    updates_df
                ),
            )

    def _needs_regrouping(
        self, existing_df: DataFrame, partitions: Collection[str]
    ) -> bool:
        target_file_count = max(
            len(partitions), estimate_size_bytes(existing_df) / TARGET_FILE_BYTES
        )
        return (
            len(existing_df._jdf.inputFiles()) >= MAX_FILE_SURPLUS * target_file_count
        )

    def _distributed(self, rows: DataFrame) -> DataFrame:
        num_partitions = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), MIN_WRITE_SLOTS
        )
        return rows.hint("rebalance", num_partitions, *self.partition_columns)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self.partition_columns, *self.order)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.names).withColumns(
            dict(zip(self.partition_columns, self.partition_values()))
        )

    def _empty_partition(self, partition: str) -> None:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        self._overwrite_partition(
            partition, self._with_partition(self.spark.range(0).select(*null_columns))
        )

    def _backup(self) -> Table:
        return Table(self.spark, f"{self.path}/_backup/rows", self.schema, self.format)


class BucketedTable(PartitionedTable):
    """A table partitioned by a hash of its first ``order`` column, so all rows for a meter share a directory.

    Partitioning by meter would create billions of files. The bucket count is derived from the cluster size on
    each full overwrite and persisted for incremental updates. The hash function matches Spark's shuffle
    partitioner, so after a shuffle on that column each task holds only one or a few buckets.
    """

    partition_columns = ("bucket",)

    def __init__(self, *args: Any, buckets: int | None = None, **kwargs: Any) -> None:
        super().__init__(*args, **kwargs)
        self._new_buckets = buckets or get_bucket_count(self.spark)

    def partition_values(self) -> list[Column]:
        return [self._bucket()]

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        return self.read_partitions(
            [name for (name,) in keys_df.select(self._bucket()).distinct().collect()]
        )

    def _bucket(self) -> Column:
        num_buckets = self.journal.facts(COMPLETE_ENTRY).get(
            "buckets", self._new_buckets
        )
        return pmod(F.hash(self.order[0]), num_buckets).cast("string")

    def _mark_complete(self, **metadata: Any) -> None:
        super()._mark_complete(buckets=self._new_buckets, **metadata)


class BucketedMonthlyTable(BucketedTable):
    """A bucketed table subpartitioned by the month of its second ``order`` column, so updates skip unchanged months."""

    partition_columns = ("bucket", "period")

    def partition_values(self) -> list[Column]:
        return [self._bucket(), format_month(col(self.order[1]))]

    def _needs_regrouping(
        self, existing_df: DataFrame, partitions: Collection[str]
    ) -> bool:
        # Even right after a full overwrite, the table has one file per task and month.
        if not super()._needs_regrouping(existing_df, partitions):
            return False
        num_months = len({name.partition("/")[2] for name in partitions})
        return len(
            existing_df._jdf.inputFiles()
        ) >= MAX_FILE_SURPLUS * num_months * get_task_count(
            self.spark, existing_df.count()
        )


class MonthlyTable(PartitionedTable):
    """A table partitioned by the month (``yyyy-MM``) of its first ``order`` column."""

    partition_columns = ("period",)

    def partition_values(self) -> list[Column]:
        return [format_month(col(self.order[0]))]


class ChronologicalTable(MonthlyTable):
    """A globally sorted monthly table: reading its files in name order yields rows in ascending ``order``."""

    def _needs_regrouping(
        self, existing_df: DataFrame, partitions: Collection[str]
    ) -> bool:
        return True

    def _distributed(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(*self.order)


class DailyTable(PartitionedTable):
    """A table partitioned by the date of its first ``order`` column. The partition for null dates sorts last."""

    partition_columns = ("day",)

    def partition_values(self) -> list[Column]:
        return [
            coalesce(
                col(self.order[0]).cast("date").cast("string"), lit(OPEN_DAY_PARTITION)
            )
        ]


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent XOR aggregate of row hashes. Identical rows cancel in pairs; empty input gives 0."""
    return zeroifnull(bit_xor(xxhash64(*columns, *map(isnull, columns))))
