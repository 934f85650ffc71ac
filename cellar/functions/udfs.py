"""User functions: scalar (with a setup hook), table functions and grouped aggregates.

Scalar and aggregate functions run as Arrow-batched pandas UDFs; the setup
hook of a scalar function runs once per task, before its first batch. When the
user supplies a combine step, a grouped aggregate starts where its rows are read and
only partial results move, so no task ever holds the rows of a hot group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType


def scalar_udf(setup: Callable[[], Callable[..., pd.Series]], return_type: str):
    """An iterator pandas UDF: ``setup()`` builds the per-task function, applied to each Arrow batch."""

    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        fn = setup()
        for batch in batches:
            # Spark passes a single column as it is.
            yield fn(*batch) if isinstance(batch, tuple) else fn(batch)

    return F.pandas_udf(run, return_type)


def register_scalar(spark: SparkSession, name: str, setup: Callable[[], Callable[..., pd.Series]],
                    return_type: str):
    """Register a scalar user function under ``name`` for SQL and return it for DataFrame use."""
    fn = scalar_udf(setup, return_type)
    return spark.udf.register(name, fn)


def grouped_udaf(fn: Callable[[pd.Series], float], return_type: str = "double"):
    """A series-to-scalar pandas UDF for ``groupBy().agg``."""

    def agg(values: pd.Series) -> float:
        return fn(values)

    return F.pandas_udf(agg, return_type)


def _per_group(table: pa.Table, keys: list[str], fn: Callable[[pd.Series], float], kind: pa.DataType) -> pa.Table:
    """``fn`` of the column ``_value`` for each group of a table."""
    values = table["_value"].to_pandas()
    groups = table.select(keys).append_column("_at", pa.array(np.arange(len(values)))).group_by(keys).aggregate([("_at", "list")])
    found = [fn(values.iloc[at]) for at in groups["_at_list"].to_pylist()]
    return groups.select(keys).append_column("_value", pa.array(found, kind))


def apply_udaf(df: DataFrame, keys: list[str], value: str | Column, fn: Callable[[pd.Series], float],
               name: str, combine: Callable[[pd.Series], float] | None = None, return_type: str = "double",
               keep: int = 100_000) -> DataFrame:
    """Aggregate ``value`` per group with a user function.

    With ``combine`` (which must turn partial results of ``fn`` over disjoint
    parts into the result over their union) each task aggregates its batches of rows as it reads them. What is
    shuffled is about one partial result per task and group; a task keeps at most about ``keep`` of them at a time. Without ``combine``, each group is
    aggregated in one task, which suits only groups of bounded size.
    """
    rows = df.select(*keys, (F.col(value) if isinstance(value, str) else value).alias("_value"))
    if combine is None:
        return rows.groupBy(*keys).agg(grouped_udaf(fn, return_type)("_value").alias(name))
    schema = StructType([*rows.schema.fields[:-1], StructField("_value", StructType.fromDDL(f"v {return_type}")["v"].dataType)])
    kind = to_arrow_type(schema["_value"].dataType)

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(_per_group(pa.Table.from_batches([batch]), keys, fn, kind))
            size += held[-1].num_rows
            if size > keep:
                merged = _per_group(pa.concat_tables(held), keys, combine, kind)
                held, size = [merged], merged.num_rows
                if size > keep // 2:
                    yield from merged.to_batches()
                    held, size = [], 0
        if held:
            yield from _per_group(pa.concat_tables(held), keys, combine, kind).to_batches()

    return rows.mapInArrow(partials, schema).groupBy(*keys).agg(grouped_udaf(combine, return_type)("_value").alias(name))


def register_udtf(spark: SparkSession, name: str, cls):
    """Register a Python table function class (decorated with ``pyspark.sql.functions.udtf``) for SQL."""
    return spark.udtf.register(name, cls)
