"""Pipeline that converts raw documents into token files for language model training.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the ``documents`` schema and drop any extra
columns. Empty input produces empty output. :func:`run` materializes each stage's output before starting the next, so
executor loss only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from linktally.llm.decontamination import drop_contaminated
from linktally.llm.language_id import drop_unidentified, fit_languages
from linktally.llm.mixing import (
    plan_mix,
    store_schedule,
    apply_mix,
    assign_round_robin_weights,
)
from linktally.llm.simhash_dedup import drop_near_duplicates
from linktally.llm.token_files import export_tokens
from linktally.operators.partitioning import ensure_min_partitions
from linktally.sources.storage import scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop those that match no known language.

    Null texts and texts without letters are dropped. Unlabelled documents are classified like any other and assigned
    the predicted language. Duplicate rows are kept or dropped together, and long texts are not truncated.
    """
    docs = ensure_min_partitions(docs.select(DOCUMENT_COLUMNS))
    return drop_unidentified(docs, fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per group of exact or near duplicates.

    Null and blank texts form one group. Long texts are fingerprinted in full.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, along with any rows that share their id.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and long texts are searched in full.
    """
    return drop_contaminated(
        docs.select(DOCUMENT_COLUMNS),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    )


def mix_to_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample each document zero to two times so that every source, including null, gets its target share of words.

    Writes the training order to the ``schedule`` table in ``output_dir`` and returns the scheduled rows. Null and
    blank texts have no words and are dropped. Duplicate rows count as separate documents.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    mix = plan_mix(docs, assign_round_robin_weights(docs), share=1.5, max_epochs=2)
    return apply_mix(
        docs, store_schedule(mix, f"{output_dir or scratch_dir(spark, 'mix')}/schedule")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each row as token ids and return its position, length and checksum as read back from the files.

    A null or empty text produces only the end-of-document token. Duplicate rows are all written, consecutively.
    """
    return export_tokens(docs, output_dir)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    ``output_dir`` must be a new directory. Each stage writes one table to it, and the token files and mixing schedule
    are written under ``token_files``.
    """
    output_dir = output_dir or scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        options = (
            {"output_dir": f"{output_dir}/token_files"}
            if stage in (mix_to_weights, write_tokens)
            else {}
        )
        stage(spark, docs, sf_dir, **options).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
