"""Test helpers for inspecting results, output files and query plans."""

import contextlib
import csv
import io
import itertools
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


def utc(text: str) -> datetime:
    """Parse a naive ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in their current order, with timestamps as timezone-aware datetimes."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_column(df: DataFrame, name: str) -> list:
    """Collect one column as a list, preserving row order."""
    return [value for (value,) in collect_tuples(df.select(name))]


def matrix(table: pa.Table, name: str) -> np.ndarray:
    """Convert an array column to a float64 matrix."""
    return np.stack(table[name].to_numpy()).astype(float)


def plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def _track_job_metric(
    spark: SparkSession, of_stage: Callable[..., int]
) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_metrics = []
    sc.setJobGroup(job_group, "measured")
    try:
        yield job_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for job_id in tracker.getJobIdsForGroup(job_group):
        job_metrics.append(
            sum(
                of_stage(store.lastStageAttempt(stage_id))
                for stage_id in tracker.getJobInfo(job_id).stageIds
            )
        )


def track_job_input_rows(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Track how many rows each Spark job in the block reads from files. The yielded list is populated on exit."""
    return _track_job_metric(spark, lambda stage: stage.inputRecords())


def track_shuffle_bytes(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Track shuffle bytes written per job; see :func:`track_job_input_rows`."""
    return _track_job_metric(spark, lambda stage: stage.shuffleWriteBytes())


def track_shuffle_rows(
    spark: SparkSession,
) -> contextlib.AbstractContextManager[list[int]]:
    """Track shuffle rows written per job; see :func:`track_job_input_rows`."""
    return _track_job_metric(spark, lambda stage: stage.shuffleWriteRecords())


def count_scanned_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of rows output by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    executed_plan = df._jdf.queryExecution().executedPlan()
    return sum_scan_rows(
        executed_plan.executedPlan()
        if executed_plan.nodeName() == "AdaptiveSparkPlan"
        else executed_plan
    )


def part_files(path: str | Path) -> list[Path]:
    """List the part files under a directory recursively, sorted by path."""
    return sorted(Path(str(path).removeprefix("file:")).rglob("part-*"))


def read_part_files(path: str | Path) -> str:
    """Return the concatenated text of a directory's part files."""
    return b"".join(part.read_bytes() for part in part_files(path)).decode()


def read_csv_records(path: str | Path) -> list[list[str]]:
    """Read a CSV export's header and records without Spark, as an external consumer would."""
    parts = [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in part_files(path)
    ]
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def fail_on_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, call_number: int
) -> None:
    """Patch a function to raise ``OSError`` on the given call (1-based). All other calls run normally."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def flaky(*args, **kwargs):
        if next(call_counter) == call_number:
            raise OSError("staged failure")
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, flaky)


def make_story(
    item_id: int, time: str | None = "2024-01-05 12:00", **overrides
) -> tuple:
    """Build an item table row that defaults to a valid story, with optional field overrides."""
    fields = {
        "id": item_id,
        "type": "story",
        "author": "ann",
        "time": time and utc(time),
        "title": "A title",
    }
    return tuple(
        (
            fields
            | {"text": None, "url": "https://a.example/", "score": 1, "dead": None}
            | overrides
        ).values()
    )


def make_fetch(
    fetch_id: int, item_id: int, fetched_at: str = "2025-07-01", **overrides
) -> tuple:
    """Build a refresh table row; see :func:`make_story`."""
    return fetch_id, *make_story(item_id, **overrides), utc(fetched_at)
