"""File tables: Parquet round trips, partitioned writes, delimited and quoted text, JSON documents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.functions.scalar import json_object, strict_integer, strip_space


def parquet_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def delimited_table(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = "|") -> DataFrame:
    """A typed table over separated text with no quoting; an empty field is null."""
    return (spark.read.schema(schema).option("sep", sep).option("quote", "")
            .option("escape", "").option("mode", "PERMISSIVE").csv(path))


def csv_scan(spark: SparkSession, path: str, columns: int | None = None) -> DataFrame:
    """CSV without header or schema: string columns _c0, _c1, ... as many as the first line has.

    In a folder of many files any of them may count as the first; there, give the number of ``columns``.
    """
    if columns is None:
        return spark.read.csv(path)
    return spark.read.schema(", ".join(f"_c{i} string" for i in range(columns))).csv(path)


def quoted_text_load(spark: SparkSession, path: str, fields: list[tuple[int, str, str]], sep: str = ";",
                     header_first_field: str | None = None) -> DataFrame:
    """Load separated, double-quoted text: drop header lines, pick fields by position, strip quotes, cast.

    ``fields`` lists (position, name, type). Numbers are trimmed and parsed
    strictly (null when not an integer); text keeps its spaces and case. Lines
    whose first field (quotes removed) equals ``header_first_field`` are dropped.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)

    def field(i: int):
        return F.regexp_replace(F.get(parts, i), '"', "")

    if header_first_field is not None:
        lines = lines.where(~F.coalesce(field(0) == header_first_field, F.lit(False)))
    out = []
    for pos, name, type_name in fields:
        v = field(pos)
        if type_name in ("bigint", "int", "smallint", "long"):
            out.append(strict_integer(strip_space(v), type_name).alias(name))
        elif type_name == "string":
            out.append(v.alias(name))
        else:
            out.append(strip_space(v).try_cast(type_name).alias(name))
    return lines.where(F.col("value") != "").select(*out)


def document_scan(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """A JSON-lines document collection, with a declared schema or an inferred one."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def parse_documents(texts: DataFrame, text_col: str, schema: str | T.StructType) -> tuple[DataFrame, DataFrame]:
    """(parsed documents, rejected texts): texts that are exactly one JSON object parse to ``schema``."""
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = texts.withColumn("_d", json_object(text_col, st))
    ok = F.col("_d").isNotNull()
    docs = parsed.where(ok).select(*[F.col(f"_d.{f.name}").alias(f.name) for f in st.fields])
    return docs, parsed.where(~ok).drop("_d")


def document_append(docs: DataFrame, target: str) -> None:
    """Append documents to a JSON-lines collection folder (null fields are omitted)."""
    docs.write.mode("append").json(target)


def partitioned_insert(spark: SparkSession, df: DataFrame, table: str) -> None:
    """INSERT INTO a partitioned table by position (partition columns last), appending."""
    df.write.insertInto(table, overwrite=False)
