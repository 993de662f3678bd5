"""NumPy and Arrow helpers for batch processing with bounded memory per task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 22
SLICE_BYTES = 1 << 18
SLICE_ROWS = 2048
PRODUCT_CELLS = 1 << 19


def map_texts(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` to wide rows, setting the session's batch byte limit if it is unset.

    Spark's default limit lets each task hold several copies of a 64 MB batch off-heap.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return df.mapInArrow(func, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def byte_offsets(values: pa.Array | pa.ChunkedArray, min_bytes: int = 0) -> np.ndarray:
    """Return byte offsets for string or binary values, counting at least `min_bytes` for each."""
    sizes = np.maximum(pc.binary_length(values).fill_null(0).to_numpy(), min_bytes)
    return np.cumsum(sizes, dtype=np.int64) - sizes


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `SLICE_ROWS` rows and about `n_bytes` of `column`."""
    for batch in batches:
        slice_ids = byte_offsets(batch[column], n_bytes // SLICE_ROWS) // n_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), batch.num_rows]):
            yield batch.slice(start, end - start)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_padded_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists to matrix rows, zero-padded to `width`."""
    values = np.asarray(pc.list_flatten(lists))
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.asarray(pc.list_value_length(lists))[:, None]] = values
    return matrix


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Presence(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def row_sizes(self) -> np.ndarray:
        """Return the number of nonzero entries in each row."""
        boundaries = np.arange(self.n_rows + 1, dtype=self.rows.dtype)
        return np.diff(np.searchsorted(self.rows, boundaries))

    def transposed(self, n_columns: int) -> "Presence":
        """Return the transpose of the matrix."""
        order = np.argsort(self.columns, kind="stable")
        return Presence(self.columns[order], self.rows[order], n_columns)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.n_rows, dense.shape[1]))
        step = max(PRODUCT_CELLS // dense.shape[1], 1)
        for i in range(0, len(self.rows), step):
            rows = self.rows[i : i + step]
            terms = dense.take(self.columns[i : i + step], 0)
            starts = find_run_starts(rows)
            product[rows[starts]] += np.add.reduceat(terms, starts, dtype=np.float64)
        return product
