"""Arrow batches as plain Python columns, for steps that need real code per text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def record_batch(columns: dict[str, str], values: Sequence) -> pa.RecordBatch:
    """One batch from a sequence of column values in the order of `columns`."""
    arrays = [pa.array(v, ARROW[kind]) for v, kind in zip(values, columns.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def map_columns(df: DataFrame, step: Callable, columns: dict[str, str], rows: int = 256) -> DataFrame:
    """Apply `step` to slices of a table: lists of column values in, the same out.

    At most `rows` rows are held as Python objects at a time, so memory
    follows the longest texts and not the size of a partition.
    """

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield record_batch(columns, step(*(c.to_pylist() for c in part.columns)))

    return df.mapInArrow(run, ddl(columns))
