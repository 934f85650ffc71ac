"""Document search over a collection frame: predicates, loading, deletes, facets,
statistics and paging.

Text analysis: the field is lower-cased and its tokens are the maximal runs of
Unicode letters and digits; there is no stemming and no stop list. Term and
phrase predicates are single regular expressions over the lower-cased text, so
a query scans the column once without building token arrays; proximity needs
token positions and builds the array only for documents that contain every
term. Predicates return Columns and compose with ``&`` and ``|``.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellar.operators.relational import number_rows

TOKEN = r"[\p{L}\p{N}]+"
_NOT_TOKEN = r"[^\p{L}\p{N}]"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def analyze(text: str) -> list[str]:
    """Tokens of a query string, by the same rule as the indexed text."""
    return re.findall(r"[^\W_]+", text.lower())


def tokens(col: str | Column) -> Column:
    """Lower-cased tokens of a text column in order; an empty array for null text."""
    return F.coalesce(F.regexp_extract_all(F.lower(_c(col)), F.lit(TOKEN), 0), F.array().cast("array<string>"))


def _quote(term: str) -> str:
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def _token_run(terms: list[str]) -> str:
    """Regex for the terms as adjacent whole tokens (only non-token characters between them)."""
    body = f"{_NOT_TOKEN}+".join(_quote(t) for t in terms)
    return rf"(?<![\p{{L}}\p{{N}}]){body}(?![\p{{L}}\p{{N}}])"


def term(col: str | Column, value: str) -> Column:
    """Documents whose field has a token equal to ``value`` (analyzed the same way); null never matches."""
    words = analyze(value)
    if len(words) != 1:
        return phrase(col, value)
    return F.coalesce(F.lower(_c(col)).rlike(_token_run(words)), F.lit(False))


def phrase(col: str | Column, text: str) -> Column:
    """Documents whose field holds the phrase's tokens adjacent and in order."""
    words = analyze(text)
    if not words:
        return F.lit(False)
    return F.coalesce(F.lower(_c(col)).rlike(_token_run(words)), F.lit(False))


def _positions_of(toks: Column, w: str) -> Column:
    """Ascending token positions where ``w`` occurs."""
    return F.filter(F.transform(toks, lambda x, i: F.when(x == w, i).otherwise(F.lit(-1))), lambda p: p >= 0)


def _shifted(k: int):
    return lambda p: p - k


def _in_window(lo: Column, hi: Column):
    return lambda p: (p >= lo) & (p <= hi)


def proximity(col: str | Column, text: str, slop: int) -> Column:
    """Phrase within ``slop`` position moves: distinct positions p_i of terms 1..n with
    max(p_i - i) - min(p_i - i) <= slop.

    The positions of each distinct term are computed once per document (bound
    through a one-step ``aggregate``). The anchor m = min(p_i - i) is one of the
    shifted positions; for each candidate anchor, term i needs a position in
    [m + i, m + i + slop]. Terms that repeat in the query are given distinct
    positions greedily. Documents missing a term are rejected by a cheap
    regular expression before any tokenizing.
    """
    words = analyze(text)
    if not words:
        return F.lit(False)
    n = len(words)
    distinct_words = sorted(set(words))
    slot = {w: f"p{k}" for k, w in enumerate(distinct_words)}

    def anchored(pos: Column, m: Column) -> Column:
        conds = []
        for w in distinct_words:
            ps = pos[slot[w]]
            idx = [k for k, x in enumerate(words) if x == w]
            if len(idx) == 1:
                conds.append(F.exists(ps, _in_window(m + idx[0], m + idx[0] + slop)))
                continue
            # Windows of a repeated term have equal length and rising starts, so
            # taking for each the first free position in order finds distinct
            # positions whenever they exist.
            prev = None
            for i in idx:
                window = _in_window(m + i, m + i + slop)
                pick = window if prev is None else _after(window, prev)
                chosen = F.array_min(F.filter(ps, pick))
                conds.append(chosen.isNotNull())
                prev = chosen
        return reduce(lambda a, b: a & b, conds)

    def decide(pos: Column) -> Column:
        anchors = F.array_distinct(F.concat(*[F.transform(pos[slot[words[i]]], _shifted(i)) for i in range(n)]))
        return F.exists(anchors, lambda m: anchored(pos, m))

    toks = tokens(col)
    bound = F.struct(*[_positions_of(toks, w).alias(slot[w]) for w in distinct_words])
    within = F.aggregate(F.array(F.lit(0)), bound, lambda acc, _: acc, decide)
    has_all = reduce(lambda a, b: a & b, [term(col, w) for w in distinct_words])
    return has_all & F.coalesce(within, F.lit(False))


def _after(window, prev: Column):
    return lambda p: window(p) & (p > prev)


def wildcard_to_like(pattern: str) -> str:
    """'?' is one character and '*' any run; every other character (``%``, ``_`` included) is literal."""
    out = []
    for ch in pattern:
        if ch == "?":
            out.append("_")
        elif ch == "*":
            out.append("%")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def wildcard(col: str | Column, pattern: str) -> Column:
    """Whole-value, case-sensitive wildcard match."""
    return F.coalesce(_c(col).like(wildcard_to_like(pattern)), F.lit(False))


def edit_distance(col: str | Column, value: str) -> Column:
    return F.levenshtein(_c(col), F.lit(value))


def fuzzy(col: str | Column, value: str, edits: int = 2) -> Column:
    """Values within ``edits`` insertions, deletions or substitutions of ``value`` (case-sensitive)."""
    return F.coalesce(F.levenshtein(_c(col), F.lit(value), edits) >= 0, F.lit(False))


def in_range(col: str | Column, lo=None, hi=None, include_lo: bool = True, include_hi: bool = True) -> Column:
    """lo <= col <= hi with open or closed ends; a ``None`` end is unbounded; null never matches."""
    c = _c(col)
    conds = [c.isNotNull()]
    if lo is not None:
        conds.append(c >= lo if include_lo else c > lo)
    if hi is not None:
        conds.append(c <= hi if include_hi else c < hi)
    return F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False))


def equals(col: str | Column, value) -> Column:
    """Exact equality; a null field is false."""
    return F.coalesce(_c(col) == F.lit(value), F.lit(False))


def all_of(*clauses: Column) -> Column:
    return F.coalesce(reduce(lambda a, b: a & b, clauses), F.lit(False))


def any_of(*clauses: Column) -> Column:
    return F.coalesce(reduce(lambda a, b: a | b, clauses), F.lit(False))


def add_documents(collection: DataFrame, batch: DataFrame, text_fields: list[str], key: str = "id",
                  token_suffix: str = "_tokens", order: str | None = None) -> DataFrame:
    """Load ``batch`` into the collection: a document replaces the one with its id, and every
    text field gains a token column. Of several documents of one id in the batch, that with the greatest
    ``order`` column counts; without one, ids must not repeat."""
    base_cols = [c for c in collection.columns if not c.endswith(token_suffix)]
    if order is None:
        newest = batch.select(*base_cols).dropDuplicates([key])
    else:
        newest = batch.groupBy(key).agg(F.max_by(F.struct(*base_cols), F.col(order)).alias("_d")).select("_d.*")
    kept = collection.select(*base_cols).join(newest.select(key), key, "left_anti").select(*base_cols)
    docs = kept.unionByName(newest)
    for f in text_fields:
        docs = docs.withColumn(f.rsplit("_", 1)[0] + token_suffix, tokens(f))
    return docs


def delete_by_query(docs: DataFrame, predicate: Column) -> DataFrame:
    """Remove the matching documents; a document whose predicate is null survives."""
    return docs.where(~F.coalesce(predicate, F.lit(False)))


def delete_by_id(docs: DataFrame, ids: list[str] | DataFrame, key: str = "id") -> DataFrame:
    """Remove documents by one id, a list, or a frame of ids."""
    if isinstance(ids, DataFrame):
        return docs.join(ids.select(key).distinct(), key, "left_anti").select(*docs.columns)
    return docs.where(~F.col(key).isin(list(ids)))


def facet_field(matches: DataFrame, field: str, limit: int, min_count: int = 1) -> DataFrame:
    """The ``limit`` most frequent non-null values among matches, count descending then value ascending."""
    counts = (matches.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("count"))
              .where(F.col("count") >= min_count))
    top = counts.orderBy(F.col("count").desc(), F.col(field).asc()).limit(limit)
    # The window runs over at most ``limit`` rows.
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col(field).asc()))
    return top.withColumn("rank", rank)


def facet_queries(docs: DataFrame, queries: dict[str, Column]) -> DataFrame:
    """One count per labelled predicate, each counted on its own; empty buckets give 0."""
    labels = list(queries)
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(f"q{i}") for i, p in enumerate(queries.values())]
    wide = docs.agg(*aggs)
    stack = ", ".join(f"'{lab.replace(chr(39), chr(39) * 2)}', q{i}" for i, lab in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {stack}) AS (bucket, count)")


def field_stats(matches: DataFrame, field: str) -> DataFrame:
    """min, max, sum, mean and count of the non-null values, and how many matches lack one."""
    v = F.col(field)
    return matches.agg(
        F.min(v).alias("min"), F.max(v).alias("max"), F.sum(v).alias("sum"),
        (F.sum(v) / F.count(v)).alias("mean"), F.count(v).alias("count"),
        (F.count(F.lit(1)) - F.count(v)).alias("missing"),
    )


def page_offset(matches: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+limit of the ordered matches, with the total match count.

    The page is a top-(offset+limit) selection; the total is a scalar subquery.
    The order must be total (end it with a unique column).
    """
    total = matches.select(F.count(F.lit(1))).scalar()
    page = matches.orderBy(*order).offset(offset).limit(limit)
    # The window runs over at most ``limit`` rows.
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    return page.withColumn("position", position.cast("int")).withColumn("total", total)


def cursor_after(order_cols: list[str], cursor: list, descending: list[bool] | None = None) -> Column:
    """Rows strictly after ``cursor`` in the order of ``order_cols``, as AND/OR comparisons."""
    descending = descending or [False] * len(order_cols)
    expr = None
    for c, v, desc in reversed(list(zip(order_cols, cursor, descending))):
        beyond = F.col(c) < F.lit(v) if desc else F.col(c) > F.lit(v)
        expr = beyond if expr is None else beyond | ((F.col(c) == F.lit(v)) & expr)
    return expr


def page_cursor(matches: DataFrame, order_cols: list[str], cursor: list | None, limit: int) -> DataFrame:
    """One page of ``limit`` rows after ``cursor`` (None for the first page), ascending order."""
    rows = matches if cursor is None else matches.where(cursor_after(order_cols, cursor))
    return rows.orderBy(*order_cols).limit(limit)


def cursor_pages(matches: DataFrame, order_cols: list[str], page_size: int) -> DataFrame:
    """Every match with its ``page`` and ``position`` as a cursor walk would return them.

    Walking by cursor gives page k = positions (k-1)*size+1 .. k*size of the
    total order, so the whole walk is one distributed numbering rather than one
    job per page.
    """
    numbered = number_rows(matches, order_cols)
    return numbered.withColumn("page", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int"))


def ranked(docs: DataFrame, text_col: str, id_col: str, queries: dict[str, str], folder: str, top: int = 10) -> DataFrame:
    """The ``top`` most relevant documents of each query: (query, rank, id, score).

    A document scores for each term of the query that it holds: more, the rarer the term is in the
    collection and the oftener it occurs in the document, measured by the document's length (BM25 with k1 = 1.2
    and b = 0.75). Ties go to the smaller id. Texts are read once: the lengths and term counts of all documents are
    written to ``folder``, and statistics and scores come from there. Only the best of each
    partition leave it, so matches are never sorted as a whole.
    """
    spark = docs.sparkSession
    terms = sorted({t for q in queries.values() for t in analyze(q)})
    split = docs.select(F.col(id_col).alias("id"), tokens(text_col).alias("_tokens"))
    counts = F.array(*[F.size("_tokens") - F.size(F.array_remove("_tokens", t)) for t in terms]).cast("array<int>")
    split.select("id", F.size("_tokens").alias("length"), counts.alias("found")).where("length > 0").write.parquet(folder)
    held = spark.read.schema("id string, length int, found array<int>").parquet(folder)
    stats = held.agg(F.count("id"), F.avg("length"), *[F.count_if(F.col("found")[i] > 0) for i in range(len(terms))]).first()
    documents, mean, holding = stats[0], stats[1] or 1.0, stats[2:]
    best = []
    for name, query in queries.items():
        asked = [terms.index(t) for t in dict.fromkeys(analyze(query))]
        if not asked:
            continue
        score = sum((F.when(F.col("found")[i] > 0, math.log(1 + (documents - holding[i] + 0.5) / (holding[i] + 0.5)) * 2.2 * F.col("found")[i] / (
            F.col("found")[i] + 1.2 * (0.25 + 0.75 * F.col("length") / mean))).otherwise(0.0) for i in asked), F.lit(0.0))
        matches = held.where(reduce(lambda a, b: a | b, [F.col("found")[i] > 0 for i in asked]))
        scored = matches.select("id", F.round(score, 6).alias("score")).orderBy(F.desc("score"), "id").limit(top)
        # At most ``top`` rows are numbered.
        best.append(scored.select(F.lit(name).alias("query"), F.row_number().over(Window.orderBy(F.desc("score"), "id")).alias("rank"), "id", "score"))
    if not best:
        return spark.createDataFrame([], "query string, rank int, id string, score double")
    return reduce(DataFrame.union, best)
