"""User-function jobs: a row fingerprint over nine primitive types, a tokenizing table
function, and a two-phase grouped aggregate."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.functions.udfs import apply_udaf, register_scalar, register_udtf
from cellar.sources.tables import read_table

NULL_TEXT = "\\N"


INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def canonical_text(value, type_name: str | None = None) -> str:
    """Text of one value for fingerprints: null as \\N, bytes as hex, booleans as true/false.

    ``type_name`` (a Spark type) keeps integers integral: pandas hands nullable
    integer columns over as floats.
    """
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return NULL_TEXT
    if type_name in INTEGRAL:
        return str(int(value))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, (bool, np.bool_)):
        return "true" if value else "false"
    if isinstance(value, (float, np.floating)):
        return repr(float(value))
    if isinstance(value, (int, np.integer)):
        return str(int(value))
    return str(value)


def canonical_texts(values: pd.Series, type_name: str) -> pa.Array:
    """``canonical_text`` of a whole column at once."""
    known = values.notna().to_numpy()
    held = values[known]
    if type_name in INTEGRAL:
        # Exact integers may come as text.
        texts = held if held.dtype == object else held.astype("int64").astype(str)
    elif type_name in ("float", "double"):
        texts = held.to_numpy("float64").astype(str)
    elif type_name == "boolean":
        texts = np.where(held.to_numpy(bool), "true", "false")
    elif type_name == "binary":
        texts = [bytes(v).hex() for v in held]
    else:
        texts = held
    found = pa.array(np.asarray(texts, object), pa.string(), from_pandas=True) if len(held) else pa.array([], pa.string())
    places = np.where(known, np.cumsum(known) - 1, 0)
    return pc.fill_null(found.take(pa.array(places, mask=~known)), NULL_TEXT)


def fingerprint_setup(types: list[str], salt: str = "cellar-row-v1"):
    """Setup hook: prepare the salted hasher once per task and return the batch function."""
    prefix = hashlib.md5(salt.encode())

    def digest(text: bytes) -> str:
        h = prefix.copy()
        h.update(text)
        return h.hexdigest()

    def fingerprint(*cols: pd.Series) -> pd.Series:
        rows = pc.binary_join_element_wise(*map(canonical_texts, cols, types), "|")
        return pd.Series([digest(r) for r in rows.cast(pa.binary()).to_pylist()], dtype=object)

    return fingerprint


NINE_TYPES = {
    "id": "bigint", "join_hand_up_count": "int", "hand_up_count": "smallint", "vies_answer_count": "tinyint",
    "f32": "float", "f64": "double", "has_user": "boolean", "user_id": "string", "cc_bytes": "binary",
}


def typed_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_stats columns as the nine primitive types."""
    u = read_table(spark, tables_dir, "user_stats")
    return u.select(
        "id", "join_hand_up_count", (F.col("hand_up_count") % 10000).cast("smallint").alias("hand_up_count"),
        (F.col("vies_answer_count") % 100).cast("tinyint").alias("vies_answer_count"),
        (F.col("join_vies_answer_count") / 2).cast("float").alias("f32"),
        (F.col("hand_up_count") / 3.0).cast("double").alias("f64"),
        F.col("user_id").isNotNull().alias("has_user"), "user_id", F.col("cc_id").cast("binary").alias("cc_bytes"))


def exact_arguments(types: dict[str, str]) -> list:
    """The columns as arguments of the fingerprint. Integers go as text: pandas would turn those of a batch
    with nulls into floating-point numbers, which lose digits above 2**53."""
    return [F.col(c).cast("string") if t in INTEGRAL else F.col(c) for c, t in types.items()]


def udf_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named function row_fingerprint over user_stats as nine primitive types (for change detection)."""
    types = list(NINE_TYPES.values())
    fp = register_scalar(spark, "row_fingerprint", lambda: fingerprint_setup(types), "string")
    rows = typed_user_stats(spark, tables_dir)
    return rows.select("id", fp(*exact_arguments(NINE_TYPES)).alias("fingerprint"))


@F.arrow_udtf(returnType="id string, pos int, token string")
class Tokens:
    """Table function over a table (id, text): one row per lower-cased token of each text, with its position."""

    def eval(self, texts: pa.RecordBatch) -> Iterator[pa.Table]:
        pieces = pc.split_pattern_regex(pc.utf8_lower(texts.column(1)), r"[^\p{L}\p{N}]+")
        row, token = pc.list_parent_indices(pieces).to_numpy(), pc.list_flatten(pieces)
        # Texts that begin or end between tokens have an empty piece there.
        real = pc.not_equal(token, "")
        row, token = row[real.to_numpy(zero_copy_only=False)], token.filter(real)
        pos = np.arange(len(row)) - np.searchsorted(row, row)
        yield pa.table({"id": texts.column(0).take(pa.array(row)), "pos": pa.array(pos, pa.int32()), "token": token})


def udtf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title tokens of every search document through the table function tokens(), a batch of rows at a time."""
    register_udtf(spark, "tokens", Tokens)
    read_table(spark, tables_dir, "search_docs").select("id", "title_t").createOrReplaceTempView("search_docs_titles")
    return spark.sql("SELECT id, pos, token FROM tokens(TABLE(search_docs_titles))")


def l2_norm(values: pd.Series) -> float:
    """Euclidean norm; also combines norms of disjoint parts into the norm of their union."""
    v = values.dropna().astype("float64").to_numpy()
    return float(np.sqrt(np.sum(v * v)))


def udaf_grouped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Euclidean norm of views per category, aggregated where the rows are read and then combined."""
    docs = read_table(spark, tables_dir, "search_docs").select("category_s", "views_l")
    return apply_udaf(docs, ["category_s"], "views_l", l2_norm, "views_norm", combine=l2_norm)


TITLE_TOKENS_SQL = r"""
WITH t AS (SELECT id, regexp_extract_all(lower(title_t), '[\p{L}\p{N}]+') AS tk FROM search_docs)
SELECT id, CAST(unnest(range(len(tk))) AS INT) AS pos, unnest(tk) AS token FROM t
"""

VIEWS_NORM_SQL = """
SELECT category_s, sqrt(sum(CAST(views_l AS DOUBLE) * CAST(views_l AS DOUBLE))) AS views_norm
FROM search_docs GROUP BY category_s
"""
