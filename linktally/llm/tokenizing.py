"""Tokenize texts without re-tokenizing every occurrence of a word.

A tokenizer processes only about a megabyte per second, but words recur throughout a corpus. Texts are therefore split
into pieces at boundaries that cannot affect tokenization, and only distinct pieces are tokenized.
"""

import json
import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linktally.llm.text_arrays import (
    binary_column,
    flatten_bytes,
    slice_batches,
    is_separator,
    lengths_to_offsets,
)

PIECES_PER_TEXT = 128
# Size limit of the piece cache. When it is exceeded, the least frequently used half of the entries is evicted.
REMEMBERED_BYTES = 24 << 20

# The last two UTF-8 bytes of each non-ASCII whitespace character.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# Lookup table of punctuation bytes, excluding the two that can follow a letter inside a special token.
IS_MARK = bytes(
    chr(byte) in string.punctuation and chr(byte) not in "|_" for byte in range(256)
)
# Mask of code points below 2**16 that are letters in every Unicode version, even after normalization and lowercasing.
IS_LETTER = np.array(
    [
        unicodedata.ucd_3_2_0.category(char)[0] == "L"
        and (char + unicodedata.normalize("NFC", char).lower()).isalpha()
        for char in map(chr, range(2**16))
    ]
)

# Preprocessing steps of tokenizers with an end-of-word suffix, as they appear in the tokenizer config.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _preceding_code_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the code point ending just before each offset in UTF-8 data, or 0 if it is 2**16 or above."""
    last, second, third = (
        data.take(offsets - lag, mode="clip").astype(np.int32) for lag in (1, 2, 3)
    )
    low_bits = (second & 0x3F) << 6 | last & 0x3F
    return np.select(
        [last < 0x80, second >= 0xC0, third >= 0xE0],
        [last, low_bits, (third & 0x0F) << 12 | low_bits],
    )


class PieceCache:
    """LFU cache of token ids by piece, counting one use per batch slice. It affects only speed, never results."""

    def __init__(self) -> None:
        self.entries = (
            pa.array([], pa.binary()),
            pa.array([], pa.binary()),
            np.zeros(0, np.int32),
        )

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.Array:
        """Return the token ids of distinct pieces as bytes, passing only cache misses to ``encode``."""
        cached_pieces, cached_ids, counts = self.entries
        while (
            len(counts) and cached_pieces.nbytes + cached_ids.nbytes > REMEMBERED_BYTES
        ):
            keep = np.argsort(-counts, kind="stable")[: len(counts) // 2]
            cached_pieces = cached_pieces.take(keep)
            cached_ids = cached_ids.take(keep)
            counts = counts[keep] // 2

        # Probe the input with the cached pieces to avoid building a hash table over the cache.
        positions = pc.index_in(cached_pieces, pieces)
        is_hit = np.asarray(positions.is_valid())
        cache_idx = np.full(len(pieces), -1)
        cache_idx[positions.drop_null().to_numpy()] = np.flatnonzero(is_hit)
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cached_pieces) + np.arange(len(misses))

        ids = encode(new_pieces := pieces.take(misses))
        cached_ids = pa.concat_arrays(
            [cached_ids, binary_column(ids.values.to_numpy(), ids.offsets.to_numpy())]
        )
        counts = np.append(counts + is_hit, np.ones(len(misses), np.int32))
        # Update in a single assignment so that an interrupted task leaves the cache consistent.
        self.entries = pa.concat_arrays([cached_pieces, new_pieces]), cached_ids, counts
        return cached_ids.take(cache_idx)


class PieceTokenizer:
    """Tokenizer wrapper that finds boundaries where input can be split or concatenated without changing any token.

    Byte-level BPE and BPE with an end-of-word suffix always start a new token where whitespace follows a word or
    punctuation follows a letter. Other tokenizers have no safe boundaries, so each text is a single piece.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        tokenizer = Tokenizer.from_str(json.dumps(config))
        # Broadcast the tokenizer so that it is loaded once per worker rather than once per task.
        self.tokenizer = spark.sparkContext.broadcast(tokenizer)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        suffix = config["model"].get("end_of_word_suffix")
        is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not suffix
        )
        self.marks_word_ends = (
            bool(suffix)
            and config["normalizer"]
            == {"type": "Sequence", "normalizers": WORD_NORMALIZERS}
            and pre_tokenizer.get("pretokenizers", [None])[0] == WORD_SPLITTER
        )
        self.is_separable = (
            (is_byte_level or self.marks_word_ends)
            and all(
                re.fullmatch(r"<\|\w+\|>", token["content"], re.ASCII)
                for token in added_tokens
            )
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.ends_word = np.zeros(len(self.token_bytes), bool)
        self.ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def _safe_places(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries over all ``len(data) + 1`` byte offsets."""
        is_safe = np.zeros(len(data) + 1, bool)
        if self.is_separable:
            is_space = is_separator(data)
            is_safe[2:-1] = is_space[2:] & ~is_space[1:-1]
            # Prefilter for non-ASCII whitespace: its second-to-last byte is in this range, which is rare for words.
            ends = (
                np.flatnonzero(
                    is_safe[2:-1] & (data[:-2] >= 0x80) & (data[:-2] <= 0xC2)
                )
                + 2
            )
            suffixes = data[ends - 2].astype(np.uint16) << 8 | data[ends - 1]
            is_safe[ends] = ~np.isin(suffixes, WIDE_SPACE_ENDINGS, kind="table")

            punct_offsets = (
                np.flatnonzero(
                    np.frombuffer(data[1:].tobytes().translate(IS_MARK), bool)
                )
                + 1
            )
            is_safe[punct_offsets] = IS_LETTER[
                _preceding_code_points(data, punct_offsets)
            ]
        return is_safe

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at safe boundaries and return the pieces and the index of each text's first piece."""
        data, offsets = flatten_bytes(texts)
        is_boundary = self._safe_places(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_column(data, boundaries), np.searchsorted(boundaries, offsets)

    def _ids_of(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.value.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )

    def _encode_words(self, pieces: pa.Array) -> pa.ListArray:
        """Tokenize alphabetic words in batches, splitting the resulting ids at end-of-word tokens.

        Each such word yields at least one end-of-word token, so the split is exact if the counts match. Mismatched
        batches and non-alphabetic pieces are tokenized one piece at a time.
        """
        words = pc.ascii_ltrim_whitespace(pieces.cast(pa.string()))
        is_non_alpha = pc.invert(pc.utf8_is_alpha(words))
        alpha_batches = [
            *batched(words.filter(pc.invert(is_non_alpha)).to_pylist(), PIECES_PER_TEXT)
        ]
        ids, lengths = [np.zeros(0, np.int32)], []
        for batch_idx, batch in enumerate(
            [*alpha_batches, words.filter(is_non_alpha).to_pylist()]
        ):
            batch_ids = self._ids_of(
                " ".join(batch) if batch_idx < len(alpha_batches) else ""
            )
            if len(ends := np.flatnonzero(self.ends_word[batch_ids])) == len(batch):
                ids.append(batch_ids)
                lengths += np.diff(ends, prepend=-1).tolist()
            else:
                ids += map(self._ids_of, batch)
                lengths += map(len, ids[-len(batch) :])
        encoded = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )
        return encoded.take(
            np.argsort(np.argsort(np.asarray(is_non_alpha), kind="stable"))
        )

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. Adjacent pieces are tokenized together where safe, which is much faster."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self.is_separable and self.marks_word_ends:
            return self._encode_words(pieces)
        data, offsets = flatten_bytes(pieces)
        starts_chunk = ~self._safe_places(data)[offsets]
        starts_chunk[::PIECES_PER_TEXT] = True
        chunk_ids = list(
            map(
                self._ids_of,
                binary_column(data, offsets[starts_chunk])
                .cast(pa.string())
                .to_pylist(),
            )
        )
        ids = np.concatenate([np.zeros(0, np.int32), *chunk_ids])
        if self.is_separable:
            return pa.ListArray.from_arrays(
                np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets), ids
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, chunk_ids))), ids
        )

    def encode_batches(
        self,
        batches: Iterable[pa.RecordBatch],
        end_id: int,
        cache: PieceCache | None = None,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice, its flattened token ids with ``end_id`` after each text, and the count per text."""
        cache = cache or PieceCache()
        for batch in slice_batches(batches):
            pieces, first_piece_idx = self.cut(batch["text"])
            distinct = pieces.dictionary_encode()
            ids, offsets = flatten_bytes(
                cache.ids_of(distinct.dictionary, self.encode).take(distinct.indices)
            )
            text_offsets = offsets[first_piece_idx] // 4
            yield batch, np.insert(ids.view("<u4"), text_offsets[1:], end_id), np.diff(
                text_offsets
            ) + 1
