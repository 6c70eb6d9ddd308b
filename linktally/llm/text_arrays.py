"""Vectorized NumPy operations on text columns, for splitting words without a Python loop over characters."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are separated by spaces and by the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 4 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``, not counting each slice's first row.

    Spark limits batches by row count, but intermediate arrays are many times larger than the text. Python workers are
    reused across tasks, so unused Arrow memory is released after each batch.
    """
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's concatenated bytes and ``len(values) + 1`` offsets. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_separator(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that separate words, as defined by :data:`WORD_PATTERN`."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """The words of a text column, indexed consecutively across all rows."""

    content: bytes  # All words, each followed by one space.
    offsets: (
        np.ndarray
    )  # Start offset of each word in ``content``, followed by the length of ``content``.
    firsts: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count.
    ends: np.ndarray  # End byte offset of each word within its source text.

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        """Split texts into words matching :data:`WORD_PATTERN`. A null text has no words."""
        data, text_offsets = flatten_bytes(texts)
        data = np.insert(data, text_offsets[1:], 0x20)
        text_offsets = text_offsets + np.arange(len(text_offsets))

        is_space = is_separator(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        content = np.where(is_space, np.uint8(0x20), data)[is_word_end | ~is_space]
        ends = np.flatnonzero(is_word_end)
        firsts = np.searchsorted(ends, text_offsets)
        ends -= np.repeat(text_offsets[:-1], np.diff(firsts))
        return cls(
            content.tobytes(),
            np.concatenate([[0], np.flatnonzero(content == 0x20) + 1]),
            firsts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def window_starts(self, width: int, stride: int = 1) -> np.ndarray:
        """Return the start index of each window that fits within one text. The stride restarts at each text."""
        n_windows = np.maximum((self.counts - width) // stride + 1, 0)
        return (
            np.repeat(self.firsts[:-1], n_windows)
            + concat_ranges(np.zeros_like(n_windows), n_windows) * stride
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, end)`` range, joined by single spaces."""
        content = self.content
        return (
            content[start:end]
            for start, end in zip(
                self.offsets[starts].data, (self.offsets[ends] - 1).data
            )
        )
