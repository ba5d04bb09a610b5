"""Size shuffle partitions and file splits by row count.

Adaptive query execution sizes tasks by compressed bytes and never creates more than the session's shuffle partitions.
A reading takes about 20 bytes in a shuffle but about 1,000 in the downstream sorts, so tasks sized that way
exceed executor memory.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.skew import estimate_size_bytes

ROWS_PER_TASK_SETTING = "spark.wattloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

MIN_BUCKETS = 8

SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

# A reading takes about 10 bytes on disk, and a task that sorts only once can hold several times the usual row count.
SPLIT_BYTES_PER_TASK_ROW = 64


def get_task_count(spark: SparkSession, size: float) -> int:
    """Return the number of tasks needed for ``size`` rows, at least one."""
    return max(math.ceil(size / _get_rows_per_task(spark)), 1)


def get_bucket_count(spark: SparkSession) -> int:
    """Return a new table's bucket count: enough for all cores, and a divisor or multiple of the shuffle partitions."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = count(max(MIN_BUCKETS, spark.sparkContext.defaultParallelism))
    return next(
        n
        for n in candidates
        if shuffle_partitions % n == 0 or n % shuffle_partitions == 0
    )


def spread(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition about ``size`` rows by ``keys`` into enough partitions that each can be sorted in memory.

    The partition count is a multiple of :func:`get_bucket_count`, so all keys in a partition map to one table bucket.
    """
    tasks = get_task_count(rows.sparkSession, size)
    buckets = get_bucket_count(rows.sparkSession)
    return (
        rows.repartition(*keys)
        if tasks == 1
        else rows.repartition(math.ceil(tasks / buckets) * buckets, *keys)
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file split size so that one task can sort, group or shuffle a split in memory.

    Spark's default 128 MB split holds over ten million readings, and a task that shuffles to more than 200 partitions
    buffers its entire split. The setting is session-wide, so concurrent jobs also get smaller splits, which does not
    affect their results. A limit that is already lower is left unchanged.
    """
    current_bytes, target_bytes = _get_split_bytes(spark)
    if current_bytes <= target_bytes:
        yield
        return
    spark.conf.set(SPLIT_BYTES_SETTING, target_bytes)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_BYTES_SETTING, current_bytes)


def read_in_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return ``read(spark)`` with the split size of :func:`small_splits`, regardless of when or where it is evaluated.

    The split size comes from the session that opened the files, so large inputs are opened in a cloned session.
    The caller's configuration is unchanged and applies to all downstream steps.
    """
    rows, (current_bytes, target_bytes) = read(spark), _get_split_bytes(spark)
    if current_bytes <= target_bytes or estimate_size_bytes(rows) <= target_bytes:
        return rows
    reader_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(name, value)
    reader_session.conf.set(SPLIT_BYTES_SETTING, target_bytes)
    # A union uses the session of its first input, which the optimizer then prunes because it is empty.
    return rows.limit(0).union(read(reader_session))


def _get_split_bytes(spark: SparkSession) -> tuple[int, int]:
    """Return the session's current maximum split size and the target split size for readings, in bytes."""
    current_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return current_bytes, _get_rows_per_task(spark) * SPLIT_BYTES_PER_TASK_ROW


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
