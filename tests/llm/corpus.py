"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "copy",
    "size",
    "words",
    "shard",
    "fingerprint",
    "start",
    "score",
    "spans",
    "file",
]

SYLLABLES = {
    "north": ["sk", "or", "ul", "rik", "vø", "dag", "en", "hj"],
    "south": ["la", "mi", "co", "ría", "pe", "zo", "na", "qui"],
    "east": ["жи", "ко", "ва", "ст", "ло", "ре", "ну", "да"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, language: str = "south") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to expose name collisions."""
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    ).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
