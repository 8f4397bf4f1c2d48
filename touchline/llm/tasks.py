"""Apply vectorized functions to a text column in sub-batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.words import offsets

# Vectorized code uses tens of bytes per byte of text, and is fastest when that fits the CPU cache.
SUB_BATCH_BYTES = 1 << 20


def iter_sub_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split batches into slices holding about ``SUB_BATCH_BYTES`` of ``column``.

    Each slice is yielded with that column's values as bytes; nulls become empty bytes.
    """
    for batch in batches:
        values = batch[column].cast(pa.large_binary())
        byte_offsets = offsets(pc.binary_length(values).fill_null(0).to_numpy())[:-1]
        starts = np.flatnonzero(
            np.diff(byte_offsets // SUB_BATCH_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch[start:stop], [
                value or b"" for value in values[start:stop].to_pylist()
            ]


def map_texts(
    df: DataFrame,
    solve: Callable[[list[bytes]], Iterable],
    output_ddl: str,
    source: str = "text",
) -> DataFrame:
    """Replace the ``source`` column with the ``output_ddl`` columns that ``solve`` computes from it."""
    passthrough_fields = [field for field in df.schema if field.name != source]
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch, texts in iter_sub_batches(batches, source):
            result = {
                name: sub_batch[name]
                for name in sub_batch.schema.names
                if name != source
            }
            for field, values in zip(arrow_schema, solve(texts), strict=True):
                is_arrow = isinstance(values, pa.Array)
                result[field.name] = (pc.cast if is_arrow else pa.array)(
                    values, field.type
                )
            yield pa.record_batch(result)

    return df.mapInArrow(
        map_partition, StructType([*passthrough_fields, *output_schema])
    )


def filter_texts(
    df: DataFrame, predicate: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text`` satisfies the vectorized ``predicate``."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sub_batch, texts in iter_sub_batches(batches):
            yield sub_batch.filter(pa.array(predicate(texts)))

    return df.mapInArrow(filter_partition, df.schema)


def list_array_from_offsets(
    values: np.ndarray | pa.Array, bounds: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array whose row ``r`` is ``values[bounds[r]:bounds[r + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    return list_array_from_offsets(
        np.concatenate(arrays), offsets([len(array) for array in arrays])
    )


def from_list_array(column: pa.ListArray | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a numeric Arrow list column to one NumPy array per row."""
    bounds = offsets(pc.list_value_length(column).to_numpy()).tolist()
    values = pc.list_flatten(column).to_numpy()
    return [values[start:stop] for start, stop in zip(bounds, bounds[1:])]
