"""Arrays of a fixed size that are filled by all tasks and merged: counts and membership filters.

Their size does not depend on the input, so they may be sent to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.textarrays import mix
from riskframe.session import ship_with_tasks

_BLOCKS = 64
FILTER_BITS = 1 << 23


def merged_array(rows: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray], merge: np.ufunc) -> np.ndarray | None:
    """Combine the array that ``fill`` makes of each partition, entry by entry; None for no partitions.

    Each array travels in blocks, and each block is merged by one task.  The
    length must be a multiple of 64.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = fill(batches).reshape(_BLOCKS, -1)
        yield pa.record_batch([pa.array(range(_BLOCKS)), pa.array([b.tobytes() for b in blocks]), pa.array([blocks.dtype.str] * _BLOCKS)], names=names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data, kind in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                values = np.frombuffer(data.as_buffer(), kind)
                merged[block] = merge(merged[block], values) if block in merged else values.copy()
        for block, values in merged.items():
            yield pa.record_batch([pa.array([block]), pa.array([values.tobytes()]), pa.array([values.dtype.str])], names=names)

    ship_with_tasks()
    names, schema = ["block", "data", "kind"], "block long, data binary, kind string"
    found = rows.mapInArrow(part, schema).repartition("block").mapInArrow(add, schema).toArrow().sort_by("block")
    if not found.num_rows:
        return None
    return np.concatenate([np.frombuffer(d, k) for d, k in zip(found["data"].to_pylist(), found["kind"].to_pylist(), strict=True)])


def _bit(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def may_be_in(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for a long column: false only for keys that the one-column DataFrame does not hold.

    It saves sending rows to a join that would drop them.  Among very many keys it lets more rows pass.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[_bit(batch.column(0).to_numpy())] = True
        return np.packbits(bits)

    merged = merged_array(keys, fill, np.bitwise_or)
    shared = keys.sparkSession.sparkContext.broadcast(np.zeros(FILTER_BITS // 8, np.uint8) if merged is None else merged)

    def test(column: pd.Series) -> pd.Series:
        at = _bit(column.to_numpy())
        return pd.Series((shared.value[at >> 3] >> (7 - (at & 7))) & 1 == 1)

    return F.pandas_udf(test, "boolean")
