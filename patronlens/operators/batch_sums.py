"""Sum matrix products over a DataFrame in Arrow batches.

Covariances, mixture updates and scoring many linear models require hundreds of products per row.
As SQL aggregates they exceed the JVM's compilation limits; as NumPy products on Arrow batches they are cheap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronlens.operators.rows import select_columns
from patronlens.runtime.execution import cached

# Maps a batch of rows to the predicted class of each row.
Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PackedRows:
    """Numeric columns of a DataFrame, stored in ``blocks`` as one compressed matrix per batch of rows."""

    cols: Sequence[str]
    blocks: DataFrame


Rows = DataFrame | PackedRows


@contextmanager
def packed(df: DataFrame, cols: Sequence[str]) -> Iterator[PackedRows]:
    """Cache ``cols`` as matrices for repeated sums. The conversion costs more than a sum, so it is done only once."""
    source, read_matrices = _prepare_matrix_reader(df, cols)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for matrix in read_matrices(batches):
            values = pa.compress(matrix.T.tobytes(), "lz4", asbytes=True)
            yield pa.record_batch({"n_bytes": [matrix.nbytes], "values": [values]})

    with cached(source.mapInArrow(pack, "n_bytes bigint, values binary")) as blocks:
        yield PackedRows(tuple(cols), blocks)


def sum_over_batches(
    df: Rows,
    cols: Sequence[str],
    summarize: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``summarize(matrix)`` over all batches of rows, where ``matrix`` holds ``cols`` as doubles.

    Each task emits one partial sum of the given shape, and Spark adds them element-wise.
    ``summarize`` should be a closure over NumPy values, so that executors need not import this package.
    """
    source, read_matrices = _prepare_matrix_reader(df, cols)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for matrix in read_matrices(batches):
            total += summarize(matrix)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = source.mapInArrow(sum_partition, "cell bigint, value double")
    result = np.zeros(shape)
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        result.flat[cell] = value
    return result


def _prepare_matrix_reader(
    df: Rows, cols: Sequence[str]
) -> tuple[DataFrame, Callable[..., Iterator[np.ndarray]]]:
    """Return the source DataFrame and a function that converts its Arrow batches to matrices of ``cols``."""
    n_cols = len(cols)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns],
                dtype=np.float64,
            ).T

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for n_bytes, values in zip(*batch.columns, strict=True):
                yield np.frombuffer(
                    pa.decompress(values.as_buffer(), n_bytes.as_py(), "lz4")
                ).reshape(n_cols, -1).T

    if not isinstance(df, PackedRows):
        return select_columns(df, cols), convert
    if tuple(cols) != df.cols:
        raise ValueError(f"The packed columns are {', '.join(df.cols)}")
    return df.blocks, unpack
