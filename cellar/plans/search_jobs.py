"""Search jobs over the search_docs collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.operators import search as Q
from cellar.session import work_dir
from cellar.sources.tables import read_table


def _docs(spark, tables_dir):
    return read_table(spark, tables_dir, "search_docs")


_TOKEN_POSITIONS = r"""
WITH t AS (SELECT id, regexp_extract_all(lower(body_t), '[\p{L}\p{N}]+') AS tk FROM search_docs),
p AS (SELECT id, unnest(range(len(tk))) AS i, unnest(tk) AS w FROM t)
"""

ALL_DOCUMENTS_SQL = "SELECT id, category_s, price_d FROM search_docs"

TERM_LODOR_SQL = r"""
SELECT id FROM search_docs
WHERE regexp_matches(lower(body_t), '(^|[^\p{L}\p{N}])lodor([^\p{L}\p{N}]|$)')
"""

WILDCARD_BRANDS_SQL = r"""
SELECT id, brand_s FROM search_docs
WHERE brand_s LIKE 'brand\_0_7' ESCAPE '\' OR brand_s LIKE 'brand\_1%' ESCAPE '\'
"""

FUZZY_BRANDS_SQL = """
SELECT id, brand_s, CAST(levenshtein(brand_s, 'brand_100') AS INT) AS distance
FROM search_docs WHERE levenshtein(brand_s, 'brand_100') <= 1
"""

PHRASE_MATCHES_SQL = _TOKEN_POSITIONS + """
SELECT DISTINCT a.id FROM p a JOIN p b ON a.id = b.id AND b.i = a.i + 1
WHERE a.w = 'zika' AND b.w = 'belfu'
"""

PROXIMITY_MATCHES_SQL = _TOKEN_POSITIONS + """
SELECT DISTINCT a.id FROM p a JOIN p b ON a.id = b.id AND b.i BETWEEN a.i - 1 AND a.i + 3 AND b.i <> a.i
WHERE a.w = 'zika' AND b.w = 'lodor'
"""

PRICE_RANGE_SQL = "SELECT id, price_d FROM search_docs WHERE price_d >= 10 AND price_d < 20"

BOOLEAN_MATCHES_SQL = """
SELECT id FROM search_docs
WHERE (category_s = 'cat_nezi' AND stock_i > 100) OR (brand_s = 'brand_004' AND rating_f >= 4.5)
"""

AFTER_DELETE_BY_QUERY_SQL = """
SELECT id, stock_i FROM search_docs WHERE NOT coalesce(stock_i BETWEEN 0 AND 5, false)
"""

_ZIKA_BODY = r"regexp_matches(lower(body_t), '(^|[^\p{L}\p{N}])zika([^\p{L}\p{N}]|$)')"
_ZIKA_TITLE = r"regexp_matches(lower(title_t), '(^|[^\p{L}\p{N}])zika([^\p{L}\p{N}]|$)')"

CATEGORY_FACET_SQL = f"""
WITH c AS (SELECT category_s, count(*) AS count FROM search_docs
           WHERE {_ZIKA_BODY} AND category_s IS NOT NULL GROUP BY category_s HAVING count(*) >= 10)
SELECT category_s, count, CAST(row_number() OVER (ORDER BY count DESC, category_s) AS INT) AS rank
FROM c QUALIFY rank <= 5
"""

STOCK_BUCKETS_SQL = """
SELECT '[* TO 3]' AS bucket, count(*) FILTER (WHERE stock_i <= 3) AS count FROM search_docs
UNION ALL SELECT '[4 TO 7]', count(*) FILTER (WHERE stock_i BETWEEN 4 AND 7) FROM search_docs
UNION ALL SELECT '[8 TO *]', count(*) FILTER (WHERE stock_i >= 8) FROM search_docs
"""

PRICE_STATS_SQL = """
SELECT min(price_d) AS min, max(price_d) AS max, sum(price_d) AS sum, sum(price_d) / count(price_d) AS mean,
       count(price_d) AS count, count(*) - count(price_d) AS missing
FROM search_docs WHERE category_s = 'cat_nezi'
"""

OFFSET_PAGE_SQL = """
WITH m AS (SELECT id, views_l, row_number() OVER (ORDER BY views_l DESC, id) AS position,
                  count(*) OVER () AS total
           FROM search_docs WHERE category_s = 'cat_nezi')
SELECT id, views_l, CAST(position AS INT) AS position, total FROM m WHERE position BETWEEN 21 AND 30
"""

CURSOR_PAGES_SQL = """
SELECT id, views_l, CAST((position - 1) // 500 + 1 AS INT) AS page, CAST(position AS INT) AS position
FROM (SELECT id, views_l, row_number() OVER (ORDER BY views_l, id) AS position
      FROM search_docs WHERE stock_i >= 100)
"""

FACET_REPORT_SQL = f"""
SELECT category_s, count(*) AS matches,
       count(*) FILTER (WHERE price_d < 20) AS cheap, count(*) FILTER (WHERE price_d >= 20) AS dear,
       min(price_d) AS min_price, max(price_d) AS max_price,
       first(id ORDER BY views_l DESC, id ASC) AS top_id
FROM search_docs WHERE {_ZIKA_TITLE} AND category_s IS NOT NULL
GROUP BY category_s
"""


def search_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with id, category_s and price_d."""
    return _docs(spark, tables_dir).select("id", "category_s", "price_d")


def search_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose body has the token 'lodor'."""
    return _docs(spark, tables_dir).where(Q.term("body_t", "lodor")).select("id")


def search_wildcard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands matching brand_0?7 or brand_1*."""
    docs = _docs(spark, tables_dir)
    return docs.where(Q.any_of(Q.wildcard("brand_s", "brand_0?7"), Q.wildcard("brand_s", "brand_1*"))) \
        .select("id", "brand_s")


def search_fuzzy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands within one edit of brand_100, with the distance."""
    docs = _docs(spark, tables_dir)
    return docs.where(Q.fuzzy("brand_s", "brand_100", 1)) \
        .select("id", "brand_s", Q.edit_distance("brand_s", "brand_100").cast("int").alias("distance"))


def search_phrase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with the phrase 'zika belfu'."""
    return _docs(spark, tables_dir).where(Q.phrase("body_t", "zika belfu")).select("id")


def search_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bodies with 'zika lodor' within slop 2."""
    return _docs(spark, tables_dir).where(Q.proximity("body_t", "zika lodor", 2)).select("id")


def search_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 <= price_d < 20."""
    return _docs(spark, tables_dir).where(Q.in_range("price_d", 10, 20, True, False)).select("id", "price_d")


def search_boolean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(category cat_nezi AND stock > 100) OR (brand brand_004 AND rating >= 4.5)."""
    q = Q.any_of(Q.all_of(Q.equals("category_s", "cat_nezi"), F.col("stock_i") > 100),
                 Q.all_of(Q.equals("brand_s", "brand_004"), F.col("rating_f") >= 4.5))
    return _docs(spark, tables_dir).where(q).select("id")


def search_delete_by_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection after deleting stock_i in [0 TO 5]."""
    return Q.delete_by_query(_docs(spark, tables_dir), Q.in_range("stock_i", 0, 5)).select("id", "stock_i")



def facet_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 5 categories (count >= 10) among bodies with the token 'zika'."""
    matches = _docs(spark, tables_dir).where(Q.term("body_t", "zika"))
    return Q.facet_field(matches, "category_s", 5, 10).select("category_s", "count", F.col("rank").cast("int"))


def facet_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of stock_i in [* TO 3], [4 TO 7] and [8 TO *]."""
    return Q.facet_queries(_docs(spark, tables_dir), {
        "[* TO 3]": Q.in_range("stock_i", None, 3),
        "[4 TO 7]": Q.in_range("stock_i", 4, 7),
        "[8 TO *]": Q.in_range("stock_i", 8, None),
    })


def field_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price statistics over category cat_nezi."""
    return Q.field_stats(_docs(spark, tables_dir).where(Q.equals("category_s", "cat_nezi")), "price_d")


def page_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page 3 (offset 20, limit 10) of cat_nezi by views_l descending, id ascending."""
    matches = _docs(spark, tables_dir).where(Q.equals("category_s", "cat_nezi")).select("id", "views_l")
    return Q.page_offset(matches, [F.col("views_l").desc(), F.col("id").asc()], 20, 10)


def page_cursor_walk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with stock_i >= 100 in pages of 500 by (views_l, id)."""
    matches = _docs(spark, tables_dir).where(F.col("stock_i") >= 100).select("id", "views_l")
    return Q.cursor_pages(matches, ["views_l", "id"], 500).select(
        "id", "views_l", "page", F.col("position").cast("int").alias("position"))


def search_facet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category among titles with 'zika': matches, price bands, price range and the most viewed id."""
    m = _docs(spark, tables_dir).where(Q.term("title_t", "zika") & F.col("category_s").isNotNull())
    return m.groupBy("category_s").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("price_d") < 20).alias("cheap"),
        F.count_if(F.col("price_d") >= 20).alias("dear"),
        F.min("price_d").alias("min_price"), F.max("price_d").alias("max_price"),
        F.min_by("id", F.struct(-F.col("views_l"), F.col("id"))).alias("top_id"),
    )


def load_documents(spark: SparkSession, collection: DataFrame, batch: DataFrame, text_fields: list[str]) -> DataFrame:
    """Load a batch into the collection, write the collection with its token columns and read it back."""
    path = work_dir(spark, "search_collection")
    Q.add_documents(collection, batch, text_fields).write.parquet(path)
    return spark.read.parquet(path)

FREE_TEXT_QUERIES = {"q1": "zika lodor", "q2": "Gridota lismar", "q3": "fulis"}

RANKED_DOCUMENTS_SQL = r"""
WITH d AS (SELECT id, regexp_extract_all(lower(body_t), '[\p{L}\p{N}]+') AS tk FROM search_docs),
l AS (SELECT id, tk, len(tk) AS d FROM d WHERE len(tk) > 0),
c AS (SELECT count(*) AS n_docs, avg(d) AS mean FROM l),
q(query, term) AS (VALUES ('q1', 'zika'), ('q1', 'lodor'), ('q2', 'gridota'), ('q2', 'lismar'), ('q3', 'fulis')),
f AS (SELECT query, term, id, d, len(list_filter(tk, lambda x: x = term)) AS f FROM l, q),
h AS (SELECT *, count(*) OVER (PARTITION BY query, term) AS n FROM f WHERE f > 0),
s AS (SELECT query, id, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / mean))), 6) AS score
      FROM h, c GROUP BY query, id)
SELECT query, CAST(row_number() OVER w AS INT) AS rank, id, score FROM s
WINDOW w AS (PARTITION BY query ORDER BY score DESC, id) QUALIFY rank <= 10
"""


def search_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most relevant documents of three free-text queries."""
    return Q.ranked(_docs(spark, tables_dir), "body_t", "id", FREE_TEXT_QUERIES, work_dir(spark, "term_counts"))
