"""Executor-side NumPy helpers: conversions between Arrow columns and matrices, and aggregation of partial results."""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(column: ArrowColumn, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with ``width`` columns."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, pa.array(matrix.ravel())
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes. Spark transfers binary values many times faster than arrays."""
    values = np.ascontiguousarray(matrix, dtype="<f4")
    row_type = pa.binary(values.shape[1] * values.itemsize)
    return pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values.ravel())]
    ).cast(pa.binary())


def unpack_rows(packed: ArrowColumn, width: int) -> np.ndarray:
    """Deserialize the output of :func:`pack_rows` into a writable matrix."""
    buffer = bytearray().join(packed.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, dtype="<f4").reshape(len(packed), width)


def compress_rows(matrix: np.ndarray) -> bytes:
    """Losslessly compress a matrix's float32 values. Learned weights shrink to about five sixths of their size.

    Mantissas are effectively random, but the sign and exponent byte has few distinct values and is Huffman-coded.
    """
    planes = np.ascontiguousarray(matrix, dtype="<f4").view(np.uint8).reshape(-1, 4).T
    encoder = zlib.compressobj(strategy=zlib.Z_HUFFMAN_ONLY)
    return b"".join(
        [
            matrix.size.to_bytes(8),
            planes[:3].copy(),
            encoder.compress(planes[3].copy()),
            encoder.flush(),
        ]
    )


def decompress_rows(data: bytes, num_rows: int) -> np.ndarray:
    """Decompress the output of :func:`compress_rows` into a matrix."""
    size = int.from_bytes(data[:8])
    data = np.frombuffer(data, np.uint8, offset=8)
    exponents = np.frombuffer(zlib.decompress(data[3 * size :], bufsize=size), np.uint8)
    return (
        np.stack([*data[: 3 * size].reshape(3, size), exponents], axis=1)
        .view("<f4")
        .reshape(num_rows, -1)
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are unchanged."""
    values = matrix.astype(np.float64, copy=False)
    norms = np.sqrt(np.einsum("ij,ij->i", values, values))
    return values / np.where(norms > 0, norms, 1)[:, None]


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``batch_fn`` to the columns of each record batch and sum the resulting arrays of fixed ``shape``.

    Each task computes a partial sum, and a shuffle by element index combines them, so only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (batch_fn(*batch.columns) for batch in batches), np.zeros(shape)
        ).ravel()
        indices = np.flatnonzero(partial_sum)
        yield pa.record_batch({"element": indices, "amount": partial_sum[indices]})

    partial_sums = df.mapInArrow(sum_partition, "element bigint, amount double")
    indices, sums = partial_sums.groupBy("element").sum("amount").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = sums.to_numpy()
    return total
