"""Global row numbering and lookup joins that stay parallel on large or skewed data."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from linktally.sources.storage import ensure_checkpoint_dir, session_settings

BROADCAST_LIMIT_SETTING = "spark.linktally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 96 << 20
BYTES_PER_FIELD = 24

# Number of most frequent keys to salt. Any other key accounts for less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
MAX_SALTS = 1024

# Per its docs, monotonically_increasing_id() puts the row index in this many low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has at most half that many partitions.

    Use before expensive per-row work. Inputs with more partitions are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> tuple[DataFrame, int]:
    """Sort by ``order`` and add a zero-based row number as column ``name``. Return the result and its row count.

    An unpartitioned window would run in a single task. Instead, rows are range-partitioned, sorted and numbered within
    each partition, then offset by the cumulative partition counts. The checkpoint fixes the sampled range boundaries
    so that retried tasks produce consistent results.

    ``order`` should end in a unique key, which makes the numbering deterministic and lets ties span partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = (
        df.orderBy(*order).withColumn(name, monotonically_increasing_id()).checkpoint()
    )

    partition_id = shiftright(name, _ROW_INDEX_BITS)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )

    row_number = lit(offsets)[partition_id] + pmod(name, 2**_ROW_INDEX_BITS)
    return sorted_df.withColumn(name, row_number), offsets[-1]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether the given size is within the broadcast limit."""
    return size_in_bytes <= broadcast_limit(spark)


def estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate a value's in-memory broadcast size in bytes, including nested values."""
    if isinstance(dtype, StructType):
        return sum(
            (
                estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            lit(0),
        )
    data_bytes = lit(0)
    if isinstance(dtype, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        data_bytes = 8 * array_size(value).cast("bigint")
    elif isinstance(dtype, ArrayType):
        zero = lit(0).cast("bigint")
        data_bytes = aggregate(
            value, zero, lambda acc, x: acc + estimate_value_bytes(x, dtype.elementType)
        )
    return zeroifnull(data_bytes).cast("bigint") + BYTES_PER_FIELD


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, size_in_bytes: int | None = None
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup table that grows with the data, such as words, authors or domains.

    The lookup table must have one row per ``key``. Its size is estimated unless provided, and it is broadcast if it
    fits the limit. Otherwise a salted shuffle join is used: rows with hot keys, including null, are spread across salt
    values, and the matching lookup rows are replicated for each salt.
    """
    spark = df.sparkSession
    if size_in_bytes is None:
        (size_in_bytes,) = lookup_df.agg(
            zeroifnull(F.sum(estimate_value_bytes(struct("*"), lookup_df.schema)))
        ).first()
    if fits_broadcast(spark, size_in_bytes):
        return df.join(broadcast(lookup_df), key, "left")
    salted_df, hot_keys = _salt_hot_keys(df, key)
    return _salted_join(salted_df, lookup_df, key, hot_keys)


def prepare_lookup_join(
    df: DataFrame, key: str
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a reusable :func:`lookup_join` for joining ``df`` to a new lookup table in each training iteration.

    The returned function takes a lookup table and its size in bytes. Every broadcast passes through the driver, so the
    limit applies to the tables' cumulative size. Once it is exceeded, ``df`` is salted, sorted and checkpointed once,
    and each iteration shuffles only its lookup table.
    """
    spark, total_bytes, checkpointed_df, hot_keys = df.sparkSession, 0, None, None

    def join(lookup_df: DataFrame, size_in_bytes: int) -> DataFrame:
        nonlocal total_bytes, checkpointed_df, hot_keys
        total_bytes += size_in_bytes
        if fits_broadcast(spark, total_bytes):
            return df.join(broadcast(lookup_df), key, "left")
        if checkpointed_df is None:
            salted_df, hot_keys = _salt_hot_keys(df, key)
            # Disable AQE: checkpointing an adaptive plan loses its output partitioning and sort order.
            with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
                checkpointed_df = (
                    salted_df.repartition(key, "salt")
                    .sortWithinPartitions(key, "salt")
                    .checkpoint()
                )
        return _salted_join(checkpointed_df, lookup_df, key, hot_keys)

    return join


def _salt_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a ``salt`` column, and the most frequent keys with their salt counts (``salts``)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    salt_count = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS)
    hot_keys = (
        df.groupBy(col(key).alias("hot_key"))
        .count()
        .orderBy(desc("count"), "hot_key")
        .limit(MAX_HOT_KEYS)
        .select("hot_key", least("count", lit(salt_count)).alias("salts"))
        .checkpoint()
    )

    # Salt by input partition ID so that duplicate rows are also spread out and task retries produce the same salts.
    salted_df = (
        df.join(broadcast(hot_keys), equal_null(key, "hot_key"), "left")
        .withColumn("salt", spark_partition_id() % coalesce("salts", lit(1)))
        .drop("hot_key", "salts")
    )
    return salted_df, hot_keys


def _salted_join(
    salted_df: DataFrame, lookup_df: DataFrame, key: str, hot_keys: DataFrame
) -> DataFrame:
    replicated_lookup_df = (
        lookup_df.join(broadcast(hot_keys), equal_null(key, "hot_key"), "left")
        .withColumn("salt", explode(sequence(lit(0), coalesce("salts", lit(1)) - 1)))
        .drop("hot_key", "salts")
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [key, "salt"], "left"
    ).drop("salt")
