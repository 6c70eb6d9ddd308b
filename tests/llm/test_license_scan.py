"""Test that license notices are detected at any offset and classified correctly."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linktally.llm import license_scan
from linktally.llm.license_scan import LICENSE_TEMPLATES, LicenseIndex
from tests.llm.corpus import documents, generate_text

INDEX = LicenseIndex(
    LICENSE_TEMPLATES, license_scan.MIN_CONTAINMENT, license_scan.RETRIEVAL_PROBABILITY
)


def names(index, texts):
    return [
        [match["license"] for match in matches]
        for matches in index.scan(pa.array(texts)).to_pylist()
    ]


def test_detects_every_template_at_every_alignment():
    cases = [
        (
            name,
            f"{generate_text(offset, offset)} {template.upper().replace(' ', '\n * ')} {generate_text(1, offset % 2)}",
        )
        for name, templates in LICENSE_TEMPLATES.items()
        for template in templates
        for offset in range(5)
    ]
    assert names(INDEX, [text for _, text in cases]) == [[name] for name, _ in cases]


def test_edited_notices_match_exactly_when_containment_meets_threshold():
    rng = random.Random(0)
    template = generate_text(0, 42).split()
    texts = [
        [word if rng.random() > 0.07 else "changed" for word in template]
        for _ in range(500)
    ]
    shingles = set(zip(template, template[1:], template[2:]))
    expected = [
        len(shingles.intersection(zip(text, text[1:], text[2:]))) >= 0.8 * len(shingles)
        for text in texts
    ]
    index = LicenseIndex({"made-up": [" ".join(template)]}, 0.8, 0.999)
    actual = names(
        index,
        [
            f"{generate_text(seed, seed % 9, 'north')} {' '.join(text)}"
            for seed, text in enumerate(texts)
        ],
    )
    assert list(map(bool, actual)) == expected and 100 < sum(expected) < 400


def test_scattered_phrases_do_not_match():
    words = LICENSE_TEMPLATES["ISC"][1].split()
    scattered = f" {generate_text(1, 100)} ".join(
        " ".join(words[start : start + 8]) for start in range(0, len(words), 4)
    )
    assert names(
        INDEX, [scattered, "The rights are reserved for all MIT students"]
    ) == [[], []]


@pytest.mark.parametrize(
    ("statement", "expected"),
    [
        ("MIT License", ["MIT"]),
        ("Licensed under GPLv3.", ["GPL-3.0"]),
        ("LGPLv2.1 or LGPLv2", ["LGPL-2.1", "LGPL-2.0"]),
        *(
            (f"// SPDX-License-Identifier: {name}", [name])
            for name in ("ISC", "MPL-2.0", "Unlicense", "MIT-0")
        ),
        (
            LICENSE_TEMPLATES["GPL-2.0"][-2].replace(
                "GNU General", "GNU Library General"
            ),
            ["LGPL-2.0"],
        ),
        (LICENSE_TEMPLATES["GPL-2.0"][-2].replace("version 2", "version 1"), []),
    ],
)
def test_short_and_easily_confused_statements(statement, expected):
    assert names(INDEX, [statement]) == [expected]


def test_rejects_templates_without_words():
    with pytest.raises(ValueError, match="no word"):
        LicenseIndex({"blank": ["--"]}, 0.8, 0.999)


def test_sample_documents_match_brute_force_scan(spark, medium_dir):
    def get_shingles(words, width):
        return {
            b" ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        }

    expected = set()
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        words = [word.encode() for word in re.findall(r"[^\W_]+", doc["text"].lower())]
        doc_shingles = {width: get_shingles(words, width) for width in (1, 2, 3)}
        for _, width, shingle_list, shingle_set in (
            template
            for template in INDEX.templates
            if template.shingles & doc_shingles[template.width]
        ):
            windows = (
                get_shingles(
                    words[start : start + len(shingle_list) + width - 1], width
                )
                for start in range(len(words))
            )
            if any(
                len(window & shingle_set) >= 0.8 * len(shingle_set)
                for window in windows
            ):
                expected.add(doc["doc_id"])
    matched_df = license_scan.scan_licenses(spark, medium_dir).filter("n_licenses > 0")
    assert expected and {row.doc_id for row in matched_df.collect()} == expected


def test_edge_case_rows(spark, folder):
    long_text = f"🙂 İ {generate_text(1, 200_000)} "
    duplicate_row = (4, "CC BY-NC 4.0, CC BY 4.0")
    rows = [
        (1, None),
        (2, ""),
        (None, "--"),
        (3, long_text + "All rights reserved."),
        duplicate_row,
        duplicate_row,
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    actual = sorted(
        license_scan.scan_licenses(spark, folder).collect(),
        key=lambda row: row.doc_id or 0,
    )
    assert [row.n_licenses for row in actual] == [0, 0, 0, 1, 2, 2]
    assert actual[3].matches == [
        ("LicenseRef-All-Rights-Reserved", len(long_text), len(long_text) + 19, 1.0)
    ]
    assert actual[4].matches == [
        ("CC-BY-NC-4.0", 0, 12, 1.0),
        ("CC-BY-4.0", 14, 23, 1.0),
    ]
    assert license_scan.find_licenses(documents(spark, [])).collect() == []
