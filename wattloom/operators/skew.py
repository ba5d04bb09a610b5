"""Joins for skewed data, where one key may hold a large share of all rows.

Adaptive query execution splits a skewed join key only if both sides come directly from a shuffle and nothing
downstream relies on the join's partitioning. Salting always distributes the key, and it also satisfies those
two conditions, so a partition that is still too large is split further.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Each lookup row is replicated this many times; a meter or household has a hundred times as many readings.
LOOKUP_SALTS = 16

# Group totals need no replication, so they can use many more salts.
GROUP_SALTS = 1_024

# When row counts per key are known, the largest HOT_KEYS keys get one salt per ROWS_PER_SALT rows, up to MAX_SALTS.
HOT_KEYS = 10_000
ROWS_PER_SALT = 64
MAX_SALTS = 65_536

# Bloom filter sizing, in 64-bit words. Above MAX_KEYS_PER_FILTER_WORD the filter is too saturated to be useful.
MAX_FILTER_WORDS = 1 << 21
KEYS_PER_FILTER_WORD = 4
MAX_KEYS_PER_FILTER_WORD = 32


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Perform a many-to-one inner, left, semi or anti join against a lookup table with one row per key.

    The lookup table is broadcast if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise
    both sides are shuffled, and rows are salted by their source partition ID, which distributes even exact
    duplicates. If a key's rows differ in some column, pass it as ``spread_by`` to salt by that column instead:
    Spark can then still push later filters down through the join.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    salt = _salt(col(spread_by) if spread_by else spark_partition_id(), LOOKUP_SALTS)
    replicated = lookup.withColumn(
        "salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
    )
    return (
        rows.withColumn("salt", salt)
        .join(replicated, [*keys, "salt"], how)
        .drop("salt")
    )


def salted_join(
    rows: DataFrame,
    key_totals: DataFrame,
    keys: list[str],
    how: str = "inner",
    spread_by: Column | str | None = None,
) -> DataFrame:
    """Join rows to ``key_totals``, which has one row per key and that key's row count in ``size``.

    The number of salts scales with a key's row count, so small keys are not replicated. Only the salt counts of
    the :data:`HOT_KEYS` largest keys are broadcast; any other key holds less than ``1 / HOT_KEYS`` of the rows.
    ``key_totals`` is read twice, so it should be materialized or come directly from a shuffle.
    See :func:`lookup_join` for ``spread_by``.
    """
    if fits_broadcast(key_totals):
        return rows.join(broadcast(key_totals), keys, how)
    hot_salt_count = least(ceil(col("size") / ROWS_PER_SALT), lit(MAX_SALTS)).cast(
        "int"
    )
    hot_keys = (
        key_totals.filter(col("size") > ROWS_PER_SALT)
        .orderBy(desc("size"), *keys)
        .limit(HOT_KEYS)
    )
    hot_keys = broadcast(hot_keys.select(*keys, hot_salt_count.alias("salt")))
    salt_count = coalesce("salt", lit(1))
    salt_source = spark_partition_id() if spread_by is None else spread_by
    salted = rows.join(hot_keys, keys, "left").withColumn(
        "salt", _salt(salt_source, salt_count)
    )
    replicated = key_totals.join(hot_keys, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def split_by_bloom_filter(
    rows: DataFrame, build_side: DataFrame, *on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those that may match ``build_side`` and those that cannot.

    ``build_side`` should be materialized. Rows are probed against a broadcast Bloom filter of bounded size.
    If ``build_side`` exceeds the filter's capacity, every row is returned as a possible match.
    """
    key_count = build_side.count()
    if key_count > MAX_FILTER_WORDS * MAX_KEYS_PER_FILTER_WORD:
        return rows, rows.limit(0)
    word_index = pmod(
        xxhash64(*on), lit(min(key_count // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS))
    )
    hash_sql = f"hash({', '.join(on)})"
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, shiftright({hash_sql}, {shift}) & 63)"
            for shift in (0, 6, 12, 18)
        )
    )
    bloom_filter = build_side.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    probed = rows.join(
        broadcast(bloom_filter), word_index == col("filter_word"), "left"
    )
    might_match = col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def with_group_totals(
    rows: DataFrame, keys: list[str], member: str, size: str = "size"
) -> DataFrame:
    """Add each group's row count (``size``) and minimum member (``lowest``), salting so no task gets a whole group."""
    group_window = Window.partitionBy(*keys)
    salted = rows.withColumn("salt", _salt(member, GROUP_SALTS))
    totals = (
        salted.groupBy(*keys, "salt")
        .agg(count("*").alias(size), F.min(member).alias("lowest"))
        .withColumns(
            {
                size: F.sum(size).over(group_window),
                "lowest": F.min("lowest").over(group_window),
            }
        )
    )
    return salted.drop("lowest").join(totals, [*keys, "salt"]).drop("salt")


def _salt(column: Column | str, salt_count: Column | int) -> Column:
    return pmod(xxhash64(column), salt_count).cast("int")


def fits_broadcast(table: DataFrame, min_threshold_bytes: int = 0) -> bool:
    """Return True if Spark's size estimate, based on the table's files, is within the session's broadcast threshold.

    ``min_threshold_bytes`` raises the threshold for joins whose other side is very expensive to shuffle.
    It has no effect if broadcast joins are disabled.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and estimate_size_bytes(table) <= max(
        threshold, min_threshold_bytes
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's estimate of a table's size in bytes, without running a job."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
