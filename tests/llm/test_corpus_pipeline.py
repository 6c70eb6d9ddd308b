"""End-to-end tests that each pipeline stage's output propagates to the token files."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from linktally.llm.__main__ import JOB_MODULES, main
from tests.llm.corpus import documents, generate_text, split_words

BENCHMARK_ITEM = generate_text(99, 30)


def run_pipeline(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder, f"{folder}/stages").collect()


def test_each_stage_consumes_previous_stage_output(spark, folder):
    clean = [
        (doc_id, generate_text(doc_id, 100), "south", f"source {doc_id % 2}")
        for doc_id in range(6)
    ]
    clean += [
        (6, generate_text(6, 20_000), None, None),
        (None, generate_text(7, 50, "north"), "north", None),
    ]
    unidentified = [
        (10, None, "south", "source 0"),
        (11, "", None, None),
        (12, "12 34", "south", "source 1"),
    ]
    duplicates = [
        clean[0],
        (20, generate_text(1, 100), "south", None),
        (21, generate_text(6, 20_001), "south", "source 0"),
    ]
    contaminated = [
        (30, f"{generate_text(30, 80)} {BENCHMARK_ITEM}", "south", "source 1")
    ]
    result = run_pipeline(
        spark, folder, clean + unidentified + duplicates + contaminated
    )

    *stage_outputs, mixed = (
        pq.read_table(f"{folder}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        table.column_names == corpus_pipeline.DOCUMENT_COLUMNS
        for table in [*stage_outputs, mixed]
    )
    for table, expected in zip(
        stage_outputs, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert Counter(table["doc_id"].to_pylist()) == Counter(
            row[0] for row in expected
        )
    sample_counts = Counter(mixed["doc_id"].to_pylist())
    assert set(sample_counts) == {row[0] for row in clean} and all(
        sample_counts[doc_id] == 2 for doc_id in range(6)
    )
    assert mixed["lang"].null_count == 0

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in mixed["text"].to_pylist()
    ]
    checksums = zip(
        mixed["doc_id"].to_pylist(),
        (zlib.crc32(np.array(token_ids, "<u4")) for token_ids in encoded_docs),
    )
    assert Counter((row.doc_id, row.ids_crc32) for row in result) == Counter(checksums)

    schedule = pq.read_table(f"{folder}/stages/token_files/schedule").to_pylist()
    scheduled_words = Counter(
        chunk["doc_id"] for chunk in schedule for _ in range(chunk["words"])
    )
    assert scheduled_words == Counter(
        row["doc_id"] for row in mixed.to_pylist() for _ in split_words(row["text"])
    )


def test_no_documents(spark, folder):
    assert run_pipeline(spark, folder, []) == []


def test_cli_runs_single_job(spark, folder):
    documents(spark, [(1, "All rights reserved.")]).write.parquet(
        f"{folder}/documents.parquet"
    )
    main(["scan-licenses", folder, "--save", f"{folder}/licenses"], spark, JOB_MODULES)
    assert pq.read_table(f"{folder}/licenses")["n_licenses"].to_pylist() == [1]
