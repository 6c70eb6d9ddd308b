"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linktally.operators.partitioning import BROADCAST_LIMIT_SETTING
from tests.awkward_tables import SUFFIX_RULES, write_edge_case_tables, write_tables
from tests.planted_posts import WORD_VECTORS, planted_post


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local session. Its time zone has DST and a half-hour offset to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linktally tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        # Tests check stage input row counts. Above this limit, Spark evicts skipped stages first, even recent ones.
        .config("spark.ui.retainedStages", "100000")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples: Path) -> str:
    """Return the path of a sample dataset with enough posts and words to train models."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which nearly every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), scale=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with suffix rules and a saved model, but no items, posts or documents."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), scale=0)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic posts scored by a simple rule, plus the suffix rules and word vectors needed for training."""
    data_dir = tmp_path_factory.mktemp("planted")
    posts = map(planted_post, range(7000))
    return write_tables(
        data_dir, posts=posts, suffix_rules=SUFFIX_RULES, word_vectors=WORD_VECTORS
    )


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Provide a function that writes rows to the named input tables and returns their directory."""
    return partial(write_tables, tmp_path / "tables")


@pytest.fixture
def folder(tmp_path: Path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def setting(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Provide a function that sets a Spark config value for the duration of one test."""

    def set_conf(name: str, value: str) -> None:
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return set_conf


@pytest.fixture
def no_broadcast(setting: Callable[[str, str], None]) -> None:
    """Treat every lookup table as too large to broadcast."""
    setting(BROADCAST_LIMIT_SETTING, "-1")


@pytest.fixture
def many_partitions(setting: Callable[[str, str], None]) -> None:
    """Stop AQE from coalescing small shuffles into one partition, which would hide partition boundary bugs."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
