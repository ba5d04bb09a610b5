"""Bronze layer: the audit trail of all raw ingested data. No rows are cleaned or dropped here."""

import logging
import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    md5,
    regexp_extract,
)

from wattloom import schemas
from wattloom.concurrency import map_concurrently
from wattloom.functions.clock import timestamp_ntz_literal
from wattloom.operators.landing import add_lineage
from wattloom.operators.late_data import all_but, only
from wattloom.operators.sizing import small_splits
from wattloom.settings import wall_clock_now
from wattloom.sources.csv_files import read_deliveries
from wattloom.sources.tables import DEFAULT_FORMAT, TARGET_FILE_BYTES, Table

log = logging.getLogger(__name__)

DATE_COLUMN = "_ingestion_date"
LOAD_COLUMN = "_load_id"
LOAD_PREFIX = "load-"
FILES_PREFIX = "files-"


class Bronze(Table):
    """The Bronze table, partitioned by ingestion date and then by load.

    Each load writes to its own partitions, so it never affects another load, and a retry overwrites the
    partial output of a failed attempt. The table state tracks only the few uncommitted loads, so no step
    has to scan the full load history.
    """

    partition_columns = (DATE_COLUMN, LOAD_COLUMN)

    def __init__(
        self, spark: SparkSession, path: str, table_format: str = DEFAULT_FORMAT
    ) -> None:
        super().__init__(spark, path, schemas.BRONZE, table_format)

    def read(self) -> DataFrame:
        """Read the rows of all committed loads."""
        return self._landed(None)

    def read_in_force(self) -> DataFrame:
        """Read the active rows, excluding those from withdrawn (soft-deleted) source files."""
        return self._in_force(self.read())

    def read_added(self, events: Sequence[dict[str, Any]]) -> DataFrame:
        """Read the active rows added by the given events. Dates that have since been compacted are read in full."""
        compacted_dates = {
            day for event in events for day in event.get("compacted", ())
        }
        added_partitions = [
            (day, event["folder"]) for event in events for day in event.get("dates", ())
        ]
        return self._in_force(
            self._landed(
                {
                    day if day in compacted_dates else f"{day}/{folder}"
                    for day, folder in added_partitions
                }
            )
        )

    def read_withdrawn(self, events: Sequence[dict[str, Any]]) -> DataFrame | None:
        """Read the rows soft-deleted by the given events, or return None if no event is a withdrawal."""
        withdrawal_ids = [
            event["withdrawal"] for event in events if "withdrawal" in event
        ]
        return (
            only(self.read(), self._withdrawn_files(withdrawal_ids))
            if withdrawal_ids
            else None
        )

    @property
    def unfinished(self) -> list[str]:
        """The IDs of loads that have started but are not yet committed."""
        return self.state.get("unfinished", [])

    def has_landed(self, load_id: str) -> bool:
        """Return True if the load has been committed."""
        has_started = (
            LOAD_PREFIX + load_id in self.journal
            or load_id == self.state.get("first_load")
        )
        return has_started and load_id not in self.unfinished

    def start_with(
        self, df: DataFrame, load_id: str | None = None, file_per_delivery: bool = False
    ) -> int:
        """Overwrite the table with a single load of Bronze rows and return the row count.

        With ``file_per_delivery``, each data file holds rows from one source file, as if each were loaded separately.
        """
        load_id = load_id or _new_load_id()
        df = df.withColumn(LOAD_COLUMN, lit(_load_folder_name(load_id)))
        if file_per_delivery:
            df = df.withColumn(LOAD_COLUMN, md5("_source_file")).hint(
                "rebalance", LOAD_COLUMN
            )
        with small_splits(df.sparkSession):
            return self.replace(df, first_load=load_id)["total_rows"]

    def begin(self, load_id: str) -> None:
        """Register a load as in progress, hiding its rows from readers until :meth:`append` commits it."""
        self.create_if_absent()
        self.finish_compaction()
        if load_id not in self.unfinished:
            self.note_change(unfinished=[*self.unfinished, load_id])
        if LOAD_PREFIX + load_id not in self.journal:
            self.journal.record(LOAD_PREFIX + load_id)

    def append(self, df: DataFrame, load_id: str) -> int:
        """Append a load of Bronze rows unless its ID is already committed, and return the number of rows added."""
        if self.has_landed(load_id):
            log.info("load %s is already in %s", load_id, self.path)
            return 0
        self.begin(load_id)
        observation = Observation()
        folder = _load_folder_name(load_id)
        metrics = [
            count("*").alias("rows"),
            collect_set(DATE_COLUMN).cast("array<string>").alias("dates"),
        ]
        writer = self._writer(
            df.withColumn(LOAD_COLUMN, lit(folder)), observation, metrics
        )
        with small_splits(df.sparkSession):
            writer.option("partitionOverwriteMode", "dynamic").save(self.path)
        self._mark_landed(load_id, observation.get["dates"])
        log.info(
            "appended load %s to %s: %d rows",
            load_id,
            self.path,
            observation.get["rows"],
        )
        return observation.get["rows"]

    def withdraw(self, files_df: DataFrame) -> None:
        """Soft-delete the files listed in the ``_source_file`` column. This is irreversible, but their rows stay stored."""
        withdrawal_id = self.state.get("withdrawals", 0) + 1
        files_df.select("_source_file").distinct().write.parquet(
            f"{self.path}/_withdrawn/{withdrawal_id}", "overwrite"
        )
        self.note_change({"withdrawal": withdrawal_id}, withdrawals=withdrawal_id)

    def file_sizes(self) -> DataFrame:
        """Return the data file count (``files``) and total size (``bytes``) per ingestion date."""
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        day = regexp_extract(
            "path", f"{DATE_COLUMN}=([^/]+)/{LOAD_COLUMN}=[^/]+/[^/]+$", 1
        ).try_cast("date")
        return files_df.groupBy(day.alias(DATE_COLUMN)).agg(
            count("*").alias("files"), F.sum("length").alias("bytes")
        )

    def compact(
        self, cutoff_date: date, file_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact partitions before ``cutoff_date`` to one file per ``file_bytes``, and return the compacted dates.

        Rows are first copied to a staging table, which serves reads until every partition has been rewritten.
        An interrupted compaction therefore loses no data, and the next writer completes it.
        """
        self.finish_compaction()
        sizes_df = self.file_sizes().withColumn(
            "wanted", ceil(col("bytes") / file_bytes)
        )
        fragmented_df = sizes_df.filter(
            (col(DATE_COLUMN) < cutoff_date) & (col("files") > col("wanted"))
        )
        target_file_counts = {
            str(row[DATE_COLUMN]): row.wanted for row in fragmented_df.collect()
        }
        if target_file_counts:
            self._copy_aside().start_with(self._landed(target_file_counts))
            self.note_change(
                {"compacted": sorted(target_file_counts)}, compacting=target_file_counts
            )
            self.finish_compaction()
        return sorted(target_file_counts)

    def finish_compaction(self) -> None:
        """Complete any pending compaction by overwriting its partitions from the staging table."""
        if target_file_counts := self.state.get("compacting"):
            staging = self._copy_aside()
            map_concurrently(
                self.spark,
                target_file_counts,
                lambda day: self._overwrite_partition(
                    day, staging._scan([day]).coalesce(target_file_counts[day])
                ),
            )
            self.note_change(compacting={})
            staging.start_with(self._landed([]))

    def _mark_landed(self, load_id: str, dates: list[str]) -> None:
        remaining_ids = [
            pending_id for pending_id in self.unfinished if pending_id != load_id
        ]
        self.note_change(
            {"folder": _load_folder_name(load_id), "dates": dates},
            unfinished=remaining_ids,
        )

    def _landed(self, partitions: Collection[str] | None) -> DataFrame:
        state = self.state
        df = self._scan(partitions).filter(
            ~col(LOAD_COLUMN).isin(*map(_load_folder_name, state.get("unfinished", ())))
        )
        if compacting_dates := state.get("compacting"):
            unaffected_df = df.filter(
                ~col(DATE_COLUMN).cast("string").isin(*compacting_dates)
            )
            df = unaffected_df.unionByName(self._copy_aside()._scan(partitions))
        return df.select(*self.schema.names)

    def _in_force(self, df: DataFrame) -> DataFrame:
        withdrawal_ids = range(1, self.state.get("withdrawals", 0) + 1)
        return (
            all_but(df, self._withdrawn_files(withdrawal_ids)) if withdrawal_ids else df
        )

    def _withdrawn_files(self, withdrawal_ids: Sequence[int]) -> DataFrame:
        paths = (
            f"{self.path}/_withdrawn/{withdrawal_id}"
            for withdrawal_id in withdrawal_ids
        )
        return self.spark.read.schema("_source_file string").parquet(*paths).distinct()

    def _copy_aside(self) -> "Bronze":
        return Bronze(self.spark, f"{self.path}/_compacting/rows", self.format)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names, LOAD_COLUMN)


def ingest(source_path: str, bronze: Bronze, loaded_at: datetime | None = None) -> int:
    """Overwrite Bronze with the CSV files at a path, timestamped ``loaded_at`` (default: now). Return the row count."""
    raw_df = read_deliveries(bronze.spark, source_path)
    load_id = _new_load_id()
    loaded_at = loaded_at or wall_clock_now()
    row_count = bronze.start_with(
        add_lineage(raw_df, timestamp_ntz_literal(loaded_at)), load_id
    )
    bronze.journal.record(
        FILES_PREFIX + load_id,
        files=list_input_files(raw_df),
        loaded_at=loaded_at.isoformat(),
    )
    return row_count


def ingest_new_files(
    source_path: str, bronze: Bronze, loaded_at: datetime | None = None
) -> int:
    """Incrementally append the source files that no previous run has loaded. Return the number of rows added.

    A load's file list is journaled before its data is written, so an interrupted run resumes with the same
    files and ingestion timestamp, even if more files have arrived since.
    """
    spark, journal = bronze.spark, bronze.journal
    source_files = pa.table(
        {
            "file": pa.array(
                list_input_files(read_deliveries(spark, source_path)), pa.string()
            )
        }
    )
    known_files_df = journal.read(FILES_PREFIX, "files array<string>").select(
        explode("files").alias("file")
    )
    if new_files := sorted(
        file
        for (file,) in spark.createDataFrame(source_files)
        .join(known_files_df, "file", "anti")
        .collect()
    ):
        load_id = _new_load_id()
        bronze.begin(load_id)
        journal.record(
            FILES_PREFIX + load_id,
            files=new_files,
            loaded_at=(loaded_at or wall_clock_now()).isoformat(),
        )

    rows_added = 0
    for load_id in bronze.unfinished:
        if manifest := journal.facts(FILES_PREFIX + load_id):
            ingestion_time = timestamp_ntz_literal(
                datetime.fromisoformat(manifest["loaded_at"])
            )
            rows_added += bronze.append(
                add_lineage(
                    read_deliveries(spark, source_path, manifest["files"]),
                    ingestion_time,
                ),
                load_id,
            )
    return rows_added


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of the DataFrame's input files."""
    return sorted(map(unquote, df.inputFiles()))


def _new_load_id() -> str:
    return uuid.uuid4().hex


def _load_folder_name(load_id: str) -> str:
    """Hash a load ID into a partition directory name that never needs escaping."""
    return uuid.uuid5(uuid.NAMESPACE_OID, load_id).hex
