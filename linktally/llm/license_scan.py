"""Find license statements and notices anywhere in a text.

Templates are split into short chunks, and each chunk is indexed by the LSH bands of its MinHash signature. The index is
probed with the bands of sliding windows over the text, which are wide enough that every chunk fits entirely within one.
Each candidate is then verified exactly: the surrounding passage must contain enough of the template's shingles.

The index grows only with the templates and is sent to every task, so the corpus is scanned once with no shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    make_valid_utf8,
    size,
)
from xxhash import xxh32_intdigest

from linktally.llm.text_arrays import (
    Words,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from linktally.operators.partitioning import ensure_min_partitions

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
RETRIEVAL_PROBABILITY = 0.999

PIECE_SHINGLES = 5
STRIDE = 4
ROWS_PER_BAND = 2

MATCHES = "array<struct<license:string,start:bigint,end:bigint,containment:double>>"
MATCH = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "containment": pa.float64(),
    }
)

# GNU licenses by SPDX id: (name, short name, version).
GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "GPL", "2"),
    "GPL-3.0": ("GNU General Public License", "GPL", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "LGPL", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "AGPL", "3"),
}
# Creative Commons license terms, mapped from abbreviation to full name.
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
ISC_PERMISSION = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted"
)

# Common names and standard notice text for each license, keyed by SPDX id.
LICENSE_WORDINGS = {
    "MIT-0": ["MIT No Attribution", "MIT-0 License"],
    "0BSD": [
        "0BSD",
        "Zero-Clause BSD",
        f'{ISC_PERMISSION}. THE SOFTWARE IS PROVIDED "AS IS"',
    ],
    "MIT": [
        "MIT License",
        "under the MIT License",
        "terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 license",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["BSD 2-Clause", BSD_CONDITIONS],
    "BSD-3-Clause": [
        "BSD 3-Clause",
        f"{BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "ISC License",
        f"{ISC_PERMISSION}, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
    **{
        spdx_id: [
            f"{name}, version {version}",
            f"{name} v{version}",
            f"GNU {short_name} v{version}",
            f"{short_name}v{version}",
            spdx_id,
            f"is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
        ]
        for spdx_id, (name, short_name, version) in GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
        ]
        for terms, name in CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    },
}
LICENSE_TEMPLATES = {
    spdx_id: [*variants, f"SPDX-License-Identifier: {spdx_id}"]
    for spdx_id, variants in LICENSE_WORDINGS.items()
}


class Banding(NamedTuple):
    """LSH parameters: chunk size (``piece``), window ``width`` and ``stride`` in shingles, and number of ``bands``."""

    piece: int
    width: int
    stride: int
    bands: int

    @classmethod
    def for_template(
        cls, num_shingles: int, min_containment: float, target_recall: float
    ) -> "Banding":
        """Choose enough bands for a chunk and window at ``min_containment`` to collide with probability ``target_recall``."""
        chunk_size, stride = (
            (PIECE_SHINGLES, STRIDE)
            if num_shingles >= PIECE_SHINGLES
            else (num_shingles, 1)
        )
        window_size = chunk_size + stride - 1
        min_overlap = math.ceil(min_containment * chunk_size)
        band_miss_prob = (
            1
            - (min_overlap / (window_size + chunk_size - min_overlap)) ** ROWS_PER_BAND
        )
        return cls(
            chunk_size,
            window_size,
            stride,
            (
                math.ceil(math.log(1 - target_recall, band_miss_prob))
                if band_miss_prob
                else 1
            ),
        )

    def band_keys(
        self, hashes: np.ndarray, window_size: int, stride: int
    ) -> Iterator[np.ndarray]:
        """Yield each band's bucket keys for all windows over the shingle ``hashes``. ``stride`` must divide ``window_size``."""
        strided_hashes = np.ascontiguousarray(hashes.reshape(-1, stride).T)
        strides_per_window = window_size // stride
        num_windows = strided_hashes.shape[1] - strides_per_window + 1
        for band in range(self.bands):
            keys = np.zeros(num_windows, np.uint32)
            for row in range(ROWS_PER_BAND):
                multiplier = np.uint32(
                    xxh32_intdigest(b"minhash", band * ROWS_PER_BAND + row) | 1
                )
                min_hashes = (strided_hashes * multiplier).min(axis=0)
                keys *= multiplier
                keys += reduce(
                    np.minimum,
                    (
                        min_hashes[offset : offset + num_windows]
                        for offset in range(strides_per_window)
                    ),
                )
            yield keys


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace anything but letters, digits and whitespace with a space, preserving positions."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\s]", " ")


def _shingles(words: Words, starts: np.ndarray, shingle_size: int) -> list[bytes]:
    return list(words.phrases(starts, starts + shingle_size))


def _word_hashes(words: Words) -> np.ndarray:
    word_indices = np.arange(words.firsts[-1])
    return np.fromiter(
        map(xxh32_intdigest, words.phrases(word_indices, word_indices + 1)),
        np.uint32,
        len(word_indices),
    )


def _shingle_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, shingle_size: int
) -> np.ndarray:
    hashes = word_hashes[starts]
    for offset in range(1, shingle_size):
        hashes = (hashes ^ hashes >> 15) * np.uint32(0x9E3779B1) + word_hashes[
            starts + offset
        ]
    return hashes


class Template(NamedTuple):
    """One variant of a license text, with its ``width``-word shingles as both an ordered list and a set."""

    license: str
    width: int
    in_order: list[bytes]
    shingles: frozenset[bytes]


class LicenseIndex:
    """A MinHash LSH index of license template chunks, with each template's shingles for exact verification."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        target_recall: float,
    ) -> None:
        self.min_containment = min_containment
        self.templates: list[Template] = []
        # One hash table per shingle size, banding and band: bucket key -> [(template index, chunk start in shingles)].
        self.tables: dict[
            int, dict[Banding, list[dict[int, list[tuple[int, int]]]]]
        ] = defaultdict(dict)
        for license_id, variants in templates.items():
            for variant in variants:
                words = Words.of(_normalize_texts(pa.array([variant])))
                if not (shingle_size := min(int(words.counts[0]), SHINGLE_WORDS)):
                    raise ValueError(f"The template {variant!r} has no word")
                starts = words.window_starts(shingle_size)

                banding = Banding.for_template(
                    len(starts), min_containment, target_recall
                )
                chunk_starts = np.minimum(
                    np.arange(0, len(starts), banding.piece),
                    len(starts) - banding.piece,
                )
                chunk_hashes = _shingle_hashes(
                    _word_hashes(words),
                    chunk_starts[:, None] + np.arange(banding.piece),
                    shingle_size,
                )
                tables = self.tables[shingle_size].setdefault(
                    banding, [defaultdict(list) for _ in range(banding.bands)]
                )
                for table, keys in zip(
                    tables,
                    banding.band_keys(chunk_hashes, banding.piece, banding.piece),
                ):
                    for key, chunk_start in zip(keys.tolist(), chunk_starts.tolist()):
                        table[key].append((len(self.templates), chunk_start))
                shingles = _shingles(words, starts, shingle_size)
                self.templates.append(
                    Template(license_id, shingle_size, shingles, frozenset(shingles))
                )

        # For each template, the runs of shingles that distinguish it from other licenses' templates that would
        # otherwise match it.
        self.differences = [
            [
                list(shingle_run)
                for other in self.templates
                if other.license != template.license
                and min_containment
                <= len(template.shingles & other.shingles) / len(template.shingles)
                for is_shared, shingle_run in groupby(
                    template.in_order, other.shingles.__contains__
                )
                if not is_shared
            ]
            for template in self.templates
        ]

    def retrieve(
        self, words: Words, word_hashes: np.ndarray, shingle_size: int
    ) -> set[tuple[int, int, int, int]]:
        """Return candidate matches as ``(row, template_idx, start, end)``, with offsets in shingles within each text."""
        shingle_counts = np.maximum(words.counts - shingle_size + 1, 0)
        # Align each text to a stride boundary and pad it, so its windows do not depend on adjacent texts.
        offsets = lengths_to_offsets(
            (shingle_counts + STRIDE - 1) // STRIDE * STRIDE + STRIDE
        )
        hashes = np.full(offsets[-1], xxh32_intdigest(b""), np.uint32)
        hashes[concat_ranges(offsets[:-1], shingle_counts)] = _shingle_hashes(
            word_hashes, words.window_starts(shingle_size), shingle_size
        )

        hits = set()
        for banding, tables in self.tables[shingle_size].items():
            for table, keys in zip(
                tables, banding.band_keys(hashes, banding.width, banding.stride)
            ):
                window_indices = np.flatnonzero(
                    pc.is_in(keys, pa.array(list(table), pa.uint32()))
                )
                for window_start, key in zip(
                    (window_indices * banding.stride).tolist(),
                    keys[window_indices].tolist(),
                ):
                    hits.update(
                        (window_start, banding.stride, *chunk) for chunk in table[key]
                    )

        candidates = set()
        for window_start, stride, template_idx, chunk_start in hits:
            row = offsets.searchsorted(window_start, side="right") - 1
            template_length = len(self.templates[template_idx].in_order)
            # The margin allows for inserted words, such as a copyright holder's name.
            start = window_start - offsets[row] - chunk_start
            margin = template_length // 4
            if start + chunk_start < shingle_counts[row]:
                end = min(
                    start + stride - 1 + template_length + margin, shingle_counts[row]
                )
                candidates.add((row, template_idx, max(start - margin, 0), end))
        return candidates

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the verified matches for each text, sorted by start offset."""
        normalized_texts = _normalize_texts(texts)
        words = Words.of(normalized_texts)
        word_hashes = _word_hashes(words)
        verified_by_row = defaultdict(set)
        for shingle_size in self.tables:
            for row, template_idx, start, end in self.retrieve(
                words, word_hashes, shingle_size
            ):
                license_id, _, _, template_shingles = self.templates[template_idx]
                passage_shingles = _shingles(
                    words, words.firsts[row] + np.arange(start, end), shingle_size
                )
                shared_shingles = template_shingles.intersection(passage_shingles)
                containment = len(shared_shingles) / len(template_shingles)
                if containment >= self.min_containment and not any(
                    map(shared_shingles.isdisjoint, self.differences[template_idx])
                ):
                    positions = [
                        start + offset
                        for offset, shingle in enumerate(passage_shingles)
                        if shingle in template_shingles
                    ]
                    match_cost = (
                        len(template_shingles) - 2 * len(shared_shingles) - shingle_size
                    )
                    verified_by_row[row].add(
                        (
                            match_cost,
                            license_id,
                            positions[0],
                            positions[-1] + shingle_size,
                            containment,
                        )
                    )

        matches = [[] for _ in range(len(texts))]
        for row, verified_matches in verified_by_row.items():
            word_spans = [
                word.span()
                for word in re.finditer(r"\S+", normalized_texts[row].as_py())
            ]
            is_matched = np.zeros(len(word_spans), bool)
            for _, license_id, start, end, containment in sorted(verified_matches):
                if not is_matched[start:end].any():
                    is_matched[start:end] = True
                    matches[row].append(
                        (
                            license_id,
                            word_spans[start][0],
                            word_spans[end - 1][1],
                            containment,
                        )
                    )
            matches[row].sort(key=lambda match: match[1])
        return pa.array(matches, pa.list_(MATCH))


def find_licenses(
    docs_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    target_recall: float = RETRIEVAL_PROBABILITY,
) -> DataFrame:
    """Return ``doc_id`` and license ``matches`` for each input row.

    Each match is ``(license, start, end, containment)``, with offsets in code points.

    ``templates`` maps each license to its text variants. A passage matches if it contains at least ``min_containment``
    of a template's three-word shingles, or all of a shorter template, ignoring case, punctuation and line breaks. It
    must also contain part of every phrase that distinguishes the template from similar templates of other licenses.
    Matches at the threshold are retrieved with probability at least ``target_recall``, and closer matches with higher
    probability. Overlaps are resolved by the highest count of shared words minus missing shingles, with ties broken by
    ascending license name.

    Null and empty texts have no matches, and long texts are not truncated. Null ids and duplicate rows are preserved,
    extra columns are ignored, and empty input returns no rows.
    """
    index = LicenseIndex(templates, min_containment, target_recall)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes=1 << 20):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": index.scan(batch["text"])}
            )

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(scan_batches, f"doc_id bigint, matches {MATCHES}")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their match offsets."""
    docs_df = ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    licenses_col = array_sort(array_distinct("matches.license"))
    return find_licenses(docs_df).select(
        "doc_id",
        size(licenses_col).alias("n_licenses"),
        array_join(licenses_col, ",").alias("licenses"),
        "matches",
    )
