"""Helpers for regrouping the Arrow batches that ``mapInArrow`` passes to a task."""

import itertools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Solver = Callable[[pa.Table], pa.Table]


def per_group(batches: Batches, solve: Solver, key: str) -> Batches:
    """Apply ``solve`` to each contiguous ``key`` group; far cheaper per group than ``applyInArrow``."""

    def split_by_key() -> Batches:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[key]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in itertools.pairwise([0, *run_ends])
            )

    for _, group in itertools.groupby(split_by_key(), lambda run: run[key][0].as_py()):
        yield from solve(pa.Table.from_batches(group)).to_batches()


def per_chunk(batches: Batches, solve: Solver, size: int) -> Batches:
    """Buffer whole batches until they reach ``size`` rows, and apply ``solve`` to each chunk."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield from solve(pa.Table.from_batches(buffer)).to_batches()
            buffer = []
    if buffer:
        yield from solve(pa.Table.from_batches(buffer)).to_batches()
