import pytest
from pyspark.sql import functions as F

from cellar.operators import search as Q
from cellar.plans import search_jobs as J
from tests.oracle import assert_same


CASES = [
    (J.search_all, J.ALL_DOCUMENTS_SQL),
    (J.search_term, J.TERM_LODOR_SQL),
    (J.search_wildcard, J.WILDCARD_BRANDS_SQL),
    (J.search_fuzzy, J.FUZZY_BRANDS_SQL),
    (J.search_phrase, J.PHRASE_MATCHES_SQL),
    (J.search_proximity, J.PROXIMITY_MATCHES_SQL),
    (J.search_range, J.PRICE_RANGE_SQL),
    (J.search_boolean, J.BOOLEAN_MATCHES_SQL),
    (J.search_delete_by_query, J.AFTER_DELETE_BY_QUERY_SQL),
    (J.facet_field, J.CATEGORY_FACET_SQL),
    (J.facet_queries, J.STOCK_BUCKETS_SQL),
    (J.field_stats, J.PRICE_STATS_SQL),
    (J.page_offset, J.OFFSET_PAGE_SQL),
    (J.page_cursor_walk, J.CURSOR_PAGES_SQL),
    (J.search_facet_report, J.FACET_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


@pytest.fixture(scope="module")
def demo(spark):
    # The 100-document collection of the classic search demo.
    rows = [(str(n), f"val{n}", n % 100, n % 30, n % 8, n % 300, float(n),
             f"Hello, I am Tom{n}, I am {n % 100} years old.") for n in range(100)]
    return spark.createDataFrame(rows, "id string, f1_s string, f6_i int, f7_i int, f8_i int, f9_i int, "
                                       "f4_d double, f11_t string")


def ids(df):
    return sorted(int(r.id) for r in df.select("id").collect())


def test_demo_queries(demo):
    assert ids(demo.where(Q.equals("f1_s", "val99"))) == [99]
    wild = ids(demo.where(Q.any_of(Q.wildcard("f1_s", "val?9"), Q.wildcard("f1_s", "val9*"))))
    assert wild == sorted(set(range(9, 100, 10)) | set(range(90, 100)))
    assert ids(demo.where(Q.fuzzy("f1_s", "val99", 1))) == wild
    assert len(ids(demo.where(Q.fuzzy("f1_s", "val99", 2)))) == 100
    assert ids(demo.where(Q.phrase("f11_t", "am Tom2"))) == [2]
    assert ids(demo.where(Q.proximity("f11_t", "I Tom2", 2))) == [2]
    assert ids(demo.where(Q.in_range("f6_i", None, 3, include_hi=False))) == [0, 1, 2]


def test_demo_facets(demo):
    f = {r.f8_i: r["count"] for r in Q.facet_field(demo, "f8_i", 5, 10).collect()}
    assert f == {0: 13, 1: 13, 2: 13, 3: 13, 4: 12}
    fq = {r.bucket: r["count"] for r in Q.facet_queries(demo, {
        "a": Q.in_range("f8_i", None, 3), "b": Q.in_range("f8_i", 4, 7), "c": Q.in_range("f8_i", 8, None)}).collect()}
    assert fq == {"a": 52, "b": 48, "c": 0}
    s = Q.field_stats(demo, "f7_i").collect()[0]
    assert (s["min"], s["max"], s["sum"], s["mean"]) == (0, 29, 1350, 13.5)
    assert demo.where(Q.in_range("f9_i", 0, 5)).count() == 6
    assert demo.where(F.col("f7_i").between(0, 15)).count() == 58


def test_proximity_brute_force(spark):
    import itertools
    import random

    random.seed(7)
    vocab = ["a", "b", "c", "d"]
    texts = [" ".join(random.choice(vocab) for _ in range(random.randint(0, 9))) for _ in range(300)]
    texts += ["A, b!", "", None, "b a", "a x x x b", "a a"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    for q, slop in [("a b", 0), ("a b", 2), ("b a c", 1), ("a a", 0), ("a a b", 3)]:
        words = q.split()
        want = set()
        for i, t in enumerate(texts):
            toks = Q.analyze(t or "")
            for ps in itertools.permutations(range(len(toks)), len(words)):
                if all(toks[p] == w for p, w in zip(ps, words)):
                    d = [p - k for k, p in enumerate(ps)]
                    if max(d) - min(d) <= slop:
                        want.add(i)
                        break
        got = {r.id for r in df.where(Q.proximity("t", q, slop)).collect()}
        assert got == want, (q, slop)


def test_cursor_walk_equals_paging(spark, tables):
    docs = spark.read.parquet(f"{tables}/search_docs.parquet").where("stock_i >= 100").select("id", "views_l")
    walk = {r.id: (r.page, r.position) for r in Q.cursor_pages(docs, ["views_l", "id"], 37).collect()}
    cursor, page, pos = None, 0, 0
    while True:
        rows = Q.page_cursor(docs, ["views_l", "id"], cursor, 37).collect()
        if not rows:
            break
        page += 1
        for r in rows:
            pos += 1
            assert walk[r.id] == (page, pos)
        cursor = [rows[-1].views_l, rows[-1].id]
    assert pos == len(walk)
