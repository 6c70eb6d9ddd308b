"""Test SimHash grouping against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from linktally.llm import simhash_dedup
from linktally.sources.storage import ensure_checkpoint_dir
from tests.helpers import plan
from tests.llm.corpus import documents, generate_text, split_words


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints):
    groups = []
    for fp in fingerprints:
        adjacent_groups = [
            group
            for group in groups
            if any(((fp ^ other) % 2**64).bit_count() <= 4 for other in group)
        ]
        groups = [group for group in groups if group not in adjacent_groups] + [
            {fp}.union(*adjacent_groups)
        ]
    return {fp: group for group in groups for fp in group}


def make_chained_and_clustered_fingerprints():
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64)]
    for bit_flips in [4] * 12 + [5, 4, 3, 5, 5] * 10 + [30] * 40:
        fingerprints.append(
            fingerprints[-1] ^ sum(1 << bit for bit in rng.sample(range(64), bit_flips))
        )
    fingerprints += [
        fingerprints[-1] ^ rng.getrandbits(64) & 0x1084210842108421 for _ in range(60)
    ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_pivot_linking_connects_all_near_duplicate_pairs():
    fingerprints = np.sort(
        np.append(
            make_chained_and_clustered_fingerprints(),
            np.random.default_rng(0).integers(-(2**63), 2**63, 600),
        )
    )
    component_mins = fingerprints[
        simhash_dedup.link_by_pivots(fingerprints.view(np.uint64), 4)
    ]
    expected = components(fingerprints.tolist())
    assert component_mins.tolist() == [
        min(expected[fp]) for fp in fingerprints.tolist()
    ]


@pytest.mark.parametrize("shard_count", [1, 2, 10_000, 30_000_000])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(shard_count):
    masks = simhash_dedup.shard_masks(shard_count, 4)
    rng = random.Random(0)
    assert all(2 ** (mask % 2**64).bit_count() >= shard_count for mask in masks)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)


def test_chains_and_clusters_connect_across_shards_and_tasks(spark):
    ensure_checkpoint_dir(spark)
    fingerprints = make_chained_and_clustered_fingerprints().tolist()
    nodes_df = spark.createDataFrame(
        [((False, fp, 0, fp),) for fp in fingerprints], f"node {simhash_dedup.NODE}"
    )
    components_df = simhash_dedup.connected_components(
        simhash_dedup.link_fingerprints(nodes_df, 4, shard_rows=3), 40
    )
    expected = {
        fp: min(group)
        for fp, group in components(fingerprints).items()
        if fp != min(group)
    }
    assert sorted(
        components_df.select("high.doc_id", "low.doc_id").collect()
    ) == sorted(expected.items())


LONG_TEXT = generate_text(1, 20_000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (3, f"new {LONG_TEXT}"),
    (5, None),
    (6, " "),
    (7, "Two ÉWORDS"),
    (8, "two\nÉwords"),
    (None, "alone"),
]
EDGE_CASE_ROWS += [
    (10, "two éwords"),
    (11, generate_text(2, 50)),
    (11, generate_text(2, 50)),
    (11, generate_text(3, 50)),
    (None, generate_text(3, 50)),
]


def test_groups_edge_case_rows(spark):
    fingerprints = [fingerprint(text) for _, text in EDGE_CASE_ROWS]
    groups = components(fingerprints)
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(EDGE_CASE_ROWS, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in groups[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(EDGE_CASE_ROWS, fingerprints)
    ]
    actual = simhash_dedup.group_near_duplicates(
        documents(spark, EDGE_CASE_ROWS)
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert len(re.findall(r"Exchange\nInput .*\brow#", plan(deduplicated_df))) == 1
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 5, 7, None, 10, 11, 11]
    )


def test_fingerprints_are_sixteen_hex_digits(spark, folder):
    documents(spark, [(1, ""), (2, generate_text(4, 9))]).write.parquet(
        f"{folder}/documents.parquet"
    )
    expected = [(1, "0" * 16, 1), (2, f"{fingerprint(generate_text(4, 9)):016x}", 2)]
    assert (
        sorted(simhash_dedup.near_duplicate_groups(spark, folder).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_dedup.group_near_duplicates(documents(spark, [])).collect() == []
