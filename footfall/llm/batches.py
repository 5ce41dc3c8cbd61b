"""Helpers for running NumPy code on Arrow batches, sliced to bound Python worker memory."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20

# Keep batches small: both the JVM and the Python worker hold a copy, and they get sliced anyway.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)}


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``limit`` bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(DataType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    ddl: str,
    by: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices sized by column ``by``. ``ddl`` is the output schema."""
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[by], limit):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), schema)

    return df.mapInArrow(process_batches, ddl)


def make_text_udf(
    func: Callable[[pa.Array], object], ddl: str
) -> Callable[[Column], Column]:
    """Wrap ``func``, which returns one value of type ``ddl`` per text, as an Arrow UDF."""
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def run(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[row_slice]), arrow_type)
            for row_slice in iter_slices(texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(run, result_type)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
