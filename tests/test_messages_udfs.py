import hashlib
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellar.functions.udfs import apply_udaf
from cellar.plans import udf_jobs as U


def test_split_to_rows_odd_text(spark):
    # Made-up lines with leading, doubled and trailing spaces.
    from cellar.functions.scalar import split_drop_trailing
    texts = ["", "   ", "a", "a  b ", " a", "a b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_drop_trailing("t", " ")).collect()]
    assert got == [[""], [], ["a"], ["a", "", "b"], ["", "a"], ["a", "b"]]


def test_udf_scalar_matches_python(spark, tables):
    got = {r.id: r.fingerprint for r in U.udf_scalar(spark, tables).collect()}
    rows = U.typed_user_stats(spark, tables).collect()
    assert len(got) == len(rows)
    for r in rows:
        h = hashlib.md5(b"cellar-row-v1")
        h.update("|".join(U.canonical_text(getattr(r, c), t) for c, t in U.NINE_TYPES.items()).encode())
        assert got[r.id] == h.hexdigest()
    assert spark.sql("SELECT row_fingerprint(1L, 2, 3S, 4Y, 1.5F, 2.5D, true, 'x', X'ff')").collect()[0][0] == \
        U.fingerprint_setup(list(U.NINE_TYPES.values()))(*[__import__("pandas").Series([v]) for v in
                                (1, 2, 3, 4, 1.5, 2.5, True, "x", b"\xff")])[0]


def test_udtf_matches_builtin_tokens(spark, tables):
    got = sorted(tuple(r) for r in U.udtf_table(spark, tables).collect())
    docs = spark.read.parquet(f"{tables}/search_docs.parquet").select("id", "title_t").collect()
    want = sorted((d.id, i, t) for d in docs for i, t in enumerate(re.findall(r"[^\W_]+", (d.title_t or "").lower())))
    assert got == want


def test_udaf_two_phase_matches_direct(spark, tables):
    got = {r.category_s: r.views_norm for r in U.udaf_grouped(spark, tables).collect()}
    sums = defaultdict(float)
    for r in spark.read.parquet(f"{tables}/search_docs.parquet").select("category_s", "views_l").collect():
        sums[r.category_s] += float(r.views_l) ** 2
    assert set(got) == set(sums)
    for k, s in sums.items():
        assert math.isclose(got[k], math.sqrt(s), rel_tol=1e-9)


def test_wide_series(spark):
    import datetime as dt

    from cellar.operators import relational as R

    rows = [(dt.datetime(2026, 3, 2, h, m), t) for h in range(3) for m in (1, 30) for t in ("a", "b") if (h, t) != (1, "b")]
    df = spark.createDataFrame(rows, "ts timestamp, topic string")
    long = R.time_series(df, "ts", ["topic"], dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2, 2), bucket="hour",
                         value_name="n")
    wide = {r.hour.hour: (r.a, r.b) for r in R.wide_series(long, "hour", "topic", "n", ["a", "b"]).collect()}
    assert wide == {0: (2, 2), 1: (2, None)}


def test_running_max_and_min_brute_force(spark):
    import random

    from cellar.operators.relational import running_agg

    random.seed(5)
    # A hot group spread over several range partitions, nulls included.
    rows = [("hot" if random.random() < 0.6 else f"g{random.randint(0, 9)}", i,
             None if random.random() < 0.1 else random.randint(-50, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    for op, fn in (("max", max), ("min", min)):
        got = {r.o: r.running for r in running_agg(df, ["g"], ["o"], "v", op, partitions=6).collect()}
        acc, want = {}, {}
        for g, o, v in sorted(rows, key=lambda r: r[1]):
            if v is not None:
                acc[g] = v if g not in acc else fn(acc[g], v)
            want[o] = acc.get(g)
        assert got == want, op


def test_redelivered_messages_count_once(spark):
    """Ids with nulls are ids too; a message without a value is one, and keeps its other columns."""
    from cellar.streaming.messages import distinct_messages

    rows = [("a", 0, 1, None, "x"), ("a", 0, 2, "v", None), ("a", 1, 1, "v", "x"), ("b", 0, 1, "v", "x"), (None, None, 1, "w", None)]
    log = spark.createDataFrame(rows * 3, "topic string, partition int, offset bigint, value string, key string").select(
        "value", "topic", "partition", "offset", "key")
    got = distinct_messages(log)
    assert got.columns == log.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, log.distinct().collect())) and got.count() == len(rows)
    assert distinct_messages(log.select("offset", "partition", "topic")).count() == len(rows)
    assert distinct_messages(log.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 6, 40])
def test_running_sum_of_null_groups_and_equal_places(spark, partitions):
    """Groups of two columns with nulls; the large ones cover several partitions, and many rows share a place."""
    import random

    from cellar.operators.relational import running_agg

    r = random.Random(7)
    rows = [(r.choice([None, None, "a", "b"]), r.choice([None, 1]), i // 3, r.choice([None, i])) for i in range(900)]
    got = running_agg(spark.createDataFrame(rows, "g string, h int, o long, v long"), ["g", "h"], ["o"], "v", "sum",
                      partitions=partitions).collect()
    assert sorted(map(str, (tuple(x)[:4] for x in got))) == sorted(map(str, rows))
    for g, h in {x[:2] for x in rows}:
        own = [x for x in got if (x.g, x.h) == (g, h)]
        for o in {x.o for x in own}:  # the last of the rows that share a place has seen them all
            upto = [x[3] for x in rows if x[:2] == (g, h) and x[2] <= o and x[3] is not None]
            assert max((x.running for x in own if x.o == o and x.running is not None), default=None) == (sum(upto) if upto else None)


def test_running_max_keeps_every_row_through_a_range_write(spark, data_root, tmp_path):
    # At sf0.1 the segment ids are read by several plan branches; none may lose rows.
    import os

    from cellar.operators.relational import number_rows, running_agg

    msgs = spark.read.parquet(os.path.join(data_root, "sf0.1", "messages.parquet"))
    arrival = running_agg(msgs, ["topic", "partition"], ["offset"], F.unix_micros("timestamp"), "max", "arrival")
    out = str(tmp_path / "landed")
    arrival.repartitionByRange(9, "arrival", "offset").write.parquet(out)
    assert spark.read.parquet(out).count() == msgs.count()
    keys = msgs.select("topic", "partition", "offset").distinct()
    numbered = number_rows(keys, ["topic", "partition", "offset"])
    numbered.repartitionByRange(7, "position").write.parquet(str(tmp_path / "numbered"))
    back = spark.read.parquet(str(tmp_path / "numbered"))
    n = keys.count()
    assert back.count() == n and back.agg(F.count_distinct("position")).collect()[0][0] == n


def test_number_rows_is_a_permutation_in_sort_order(spark):
    import random

    from cellar.operators.relational import number_rows

    random.seed(9)
    # Made-up keys with ties and nulls; null sorts first, as in orderBy.
    rows = [(None if random.random() < 0.05 else random.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, i int")
    got = number_rows(df, ["k"], partitions=6).collect()
    assert sorted(r.position for r in got) == list(range(1, len(rows) + 1))
    by_pos = [r.k for r in sorted(got, key=lambda r: r.position)]
    assert by_pos == sorted((r[0] for r in rows), key=lambda k: (k is not None, k if k is not None else 0))


@pytest.mark.parametrize("keep", [3, 100_000])
def test_aggregate_of_many_batches(spark, keep):
    """One group holds most rows; keys may be null or larger than a floating-point number holds exactly."""
    rows = [(None if i % 7 == 0 else 2**60 + (i % 5 if i % 3 == 0 else 0), "x" if i % 2 else None, i % 11 or None) for i in range(900)]
    want = defaultdict(float)
    for a, b, v in rows:
        want[a, b] += (v or 0) ** 2
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = {(r.a, r.b): r.norm for r in apply_udaf(spark.createDataFrame(rows, "a bigint, b string, v int"), ["a", "b"], "v",
                                                      U.l2_norm, "norm", combine=U.l2_norm, keep=keep).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == pytest.approx({k: math.sqrt(v) for k, v in want.items()})


def test_columns_have_the_canonical_texts_of_their_values():
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(1)
    numbers = [*(rng.normal(size=300) * 10.0 ** rng.integers(-30, 30, 300)), 0.0, -0.0, 1e16, 1e15, 1e-4, 1e-5, np.inf, None]
    columns = {"double": numbers, "float": np.float32([0.1, 16777216, 1e-7]), "bigint": [str(2**60 + 1), None, "-3"],
               "int": [1, None, -7], "boolean": [True, None, False], "binary": [b"\xff\x00", b"", None],
               "string": ["a|b", "", None, "é"]}
    for kind, values in columns.items():
        for part in (pd.Series(values), pd.Series(values)[:1], pd.Series(values)[:0], pd.Series([None])):
            want = [U.canonical_text(v if not pd.isna(v) else None, kind) for v in part]
            assert U.canonical_texts(part, kind).to_pylist() == want, kind


def test_tokens_of_odd_texts(spark):
    from cellar.functions.udfs import register_udtf

    register_udtf(spark, "tokens", U.Tokens)
    texts = {1: "  Two_words, ", 2: None, 3: "", 4: "--", 5: "É1 x", 6: "a"}
    spark.createDataFrame([(str(i), t) for i, t in texts.items()], "id string, text string").createOrReplaceTempView("odd_texts")
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM tokens(TABLE(odd_texts))").collect())
    assert got == [("1", 0, "two"), ("1", 1, "words"), ("5", 0, "é1"), ("5", 1, "x"), ("6", 0, "a")]
    assert spark.sql("SELECT * FROM tokens(TABLE(SELECT * FROM odd_texts WHERE id IS NULL))").count() == 0


def test_filtered_events_are_parsed_once(spark, small_tables):
    from cellar.streaming.messages import of_topic, user_events

    log = spark.read.parquet(f"{small_tables}/messages.parquet")
    events = user_events(of_topic(log, "user_events")).where("event_time IS NOT NULL")
    assert events._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
