"""Storage helpers for scratch directories, file system operations and order-preserving text reads."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, monotonically_increasing_id


class Location:
    """A file or directory on a Hadoop-compatible file system. ``path`` is fully qualified, including the scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self.path = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def rename(self, target: "Location") -> bool:
        return self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths that the current job created and exclusively owns."""
        self._files.delete(self._path, True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``checkpoint()`` write to the folder named in ``spark.checkpoint.dir``, and return the session's part of it.

    What is stored there outlives any executor. Only a local session may leave the setting unset.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_root = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_root is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_root or tempfile.mkdtemp(prefix="linktally-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """An unused path under ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path. Spark's readers treat every path as a glob, whereas its writers do not."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _glob_status(spark: SparkSession, pattern: str) -> Sequence:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob on any Hadoop-compatible file system."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def read_matching(spark: SparkSession, pattern: str, schema: str) -> DataFrame:
    """Read all Parquet tables matching a glob into one DataFrame, which is empty if nothing matches.

    Listing parallelism is capped because Spark's default of one task per directory costs more than reading a small
    table.
    """
    listing_tasks = str(2 * spark.sparkContext.defaultParallelism)
    with session_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        return spark.read.schema(schema).parquet(
            *[pattern] * bool(_glob_status(spark, pattern))
        )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this exact path, without glob expansion."""
    return Location(spark, path).exists()


def read_in_order(
    spark: SparkSession, path: str, separator: str
) -> tuple[DataFrame, int]:
    """Return the non-empty delimited records as ``(place, value)`` rows, indexed from 0, and the record count.

    Spark splits files into blocks at separators, so each task reads only its own block regardless of line length.
    Records are numbered within each block, then offset by the record counts of preceding blocks, without a shuffle.
    Files in a directory are ordered by name.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"No text file at {path}")
    records_df = spark.read.text(escape_glob(path), lineSep=separator).select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    records_df = records_df.filter(col("value") != "").withColumn(
        "serial", monotonically_increasing_id()
    )

    # Another scan might split the files differently, so materialize the generated IDs before using them.
    scratch_path = scratch_dir(spark, "pieces")
    records_df.write.parquet(scratch_path)
    records_df = spark.read.schema(records_df.schema).parquet(scratch_path)

    # Safe to collect: one row per input split, and the driver already holds the list of splits to plan the scan.
    block_stats = (
        records_df.groupBy("file_name", "file_block_start")
        .agg(F.min("serial").alias("first_serial"), count("*").alias("size"))
        .toArrow()
        .sort_by([("file_name", "ascending"), ("file_block_start", "ascending")])
    )
    *offsets, record_count = accumulate(block_stats["size"].to_pylist(), initial=0)
    offsets_df = spark.createDataFrame(
        block_stats.append_column("first_place", pa.array(offsets, pa.int64()))
    )

    position = col("first_place") + col("serial") - col("first_serial")
    joined_df = records_df.join(
        broadcast(offsets_df), ["file_name", "file_block_start"]
    )
    return joined_df.select(position.alias("place"), "value"), record_count
