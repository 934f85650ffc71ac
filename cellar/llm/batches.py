"""Helpers for operators that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def by_text_size(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in slices whose ``column`` (text or binary) holds about ``limit`` bytes at most.

    A row larger than that is a slice of its own.
    """
    for batch in batches:
        values = batch.column(batch.schema.get_field_index(column))
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(values), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)
    # Python workers live on after their task.
    pa.default_memory_pool().release_unused()


def with_fields(schema: StructType, fields: StructType) -> StructType:
    """``schema`` followed by ``fields``; a column of the same name (whatever its case) is replaced."""
    new = {f.name.lower() for f in fields}
    return StructType([f for f in schema if f.name.lower() not in new] + list(fields))


def with_columns(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with ``columns`` at its end, in place of those of the same names."""
    new = {name.lower() for name in columns}
    kept = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n.lower() not in new]
    return pa.RecordBatch.from_arrays([c for _, c in kept] + list(columns.values()),
                                      names=[n for n, _ in kept] + list(columns))


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, list[Column]]:
    """``df`` with other names for its columns of these ``names``, so that an operator can add columns of its own,
    and what to select afterwards to have all columns of ``df`` back under their names.
    """
    taken = {c.lower() for c in df.columns} | {n.lower() for n in names}
    new = []
    for c in df.columns:
        name = c
        while c.lower() in {n.lower() for n in names} and name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        new.append(name)
    return df.toDF(*new), [F.col(f"`{n}`").alias(c) for n, c in zip(new, df.columns)]
