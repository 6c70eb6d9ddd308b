"""Tests that fill-in-the-middle examples match a row-by-row reference and round-trip to the original text."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from linktally.llm import fill_in_middle
from linktally.llm.fill_in_middle import (
    InfillSettings,
    build_infilling_example,
    restore_text,
)
from tests.comparison import assert_matches_sql
from tests.helpers import plan
from tests.llm.corpus import documents, generate_text

UNIT_PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": "(?s).",
}
TEXT_FRAGMENTS = [*"   \n\t\r\x0b\x1c\x00\xa0<>PSMé🙂語", "word", "<P", "M>"]


def reference_example(doc_id, text, settings):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[settings.unit], text)
    digest = sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *split_hashes, sample_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or sample_hash % 100 >= settings.percent
        or any(sentinel in text for sentinel in settings.marks)
    ):
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    tagged_prefix, tagged_suffix, tagged_middle = map(
        "".join, zip(settings.marks, (prefix, suffix, middle))
    )
    if order_hash % 100 < settings.suffix_first_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            tagged_suffix + tagged_prefix + tagged_middle,
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        tagged_prefix + tagged_suffix + tagged_middle,
    )


def make_edge_case_rows():
    rng = random.Random(0)
    rows = [
        (i - 20, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for i in range(600)
    ]
    edge_case_texts = [
        None,
        "",
        " ",
        "a <P> b",
        "<S>",
        "x<M>",
        generate_text(1, 30_000),
    ]
    return rows + [
        (doc_id, text)
        for doc_id in (None, 1, 1, 2, 3, 2**63 - 1)
        for text in edge_case_texts
    ]


@pytest.mark.parametrize(
    "settings",
    [
        InfillSettings(),
        InfillSettings("line", 100, 50, "[PRE]", "[SUF]", "[MID]", seed=1),
        InfillSettings("character", 90, 0),
    ],
)
def test_edge_case_rows_match_reference_and_round_trip(spark, settings):
    rows = make_edge_case_rows()
    examples = documents(spark, rows).withColumn(
        "made", build_infilling_example(col("doc_id"), col("text"), settings)
    )
    result = examples.select(
        "doc_id", "made.*", restore_text(col("made.output"), col("made.form"), settings)
    )
    expected = [
        (doc_id, *reference_example(doc_id, text, settings), text or "")
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


@pytest.mark.parametrize(
    "marks",
    [
        ("|P|", "|S|", "|M|"),
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        InfillSettings("word", 50, 50, *marks)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    result = fill_in_middle.verify_infilling_examples(spark, folder)
    assert_matches_sql(result, fill_in_middle.INFILLING_EXAMPLES_SQL, folder)


def test_sample_documents_match_sql_in_one_pass(spark, medium_dir):
    result = fill_in_middle.verify_infilling_examples(spark, medium_dir)
    assert plan(result).count("rearranged(") == 1
    assert_matches_sql(result, fill_in_middle.INFILLING_EXAMPLES_SQL, medium_dir)
