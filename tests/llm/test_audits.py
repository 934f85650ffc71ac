"""Filter interactions, toxicity and dataset manifests against plain versions on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellar.llm import filter_audit, jobs, merkle, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, part string, failed int, leaf string"


def stored(spark, folder, rows, labels=()):
    """A folder with the tables ``documents`` and ``labels``."""
    spark.createDataFrame([(*r, "x", 1, "x") for r in rows], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def documents():
    r = random.Random(4)
    texts = [None, "", " \t\n", "word " * 300, "Ärger " * 199, "A$ b", " ".join(f"w{i}" for i in range(250)), "\x1cx\x0by"]
    for _ in range(60):
        words = [r.choice(["ab", "Cd", "e#", "EFG", "h", "ï"]) + str(r.randrange(r.choice([5, 400]))) for _ in range(r.choice([3, 199, 200, 260]))]
        texts.append(" ".join(words))
    ids = r.sample(range(1000), 150)
    return [(i, r.choice(texts), r.choice(["en", "de", "", None]), r.choice(["a", "a", "a", "é", None, "z"]), r.choice([None, 5]))
            for i in ids] + [(ids[0], texts[3], "en", "alone", 1)] * 2


def test_bits_are_counted_by_carries():
    words = np.random.default_rng(1).integers(0, 2**32, 1000, np.uint32)
    for n in (0, 1, 2, 3, 4, 1000):
        assert filter_audit.bit_counts(words[:n]).tolist() == [int((words[:n] >> b & 1).sum()) for b in range(32)]


def test_filter_interactions_equal_running_every_order(spark, tmp_path, documents):
    r = random.Random(5)
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in {d[0] for d in documents} if r.random() < 0.7]
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:]
           for x in jobs.filter_interactions(spark, stored(spark, tmp_path, documents, labels)).collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failing = []
    for i, text, lang, *_ in documents:
        t = text or ""
        w = [x for x in re.split("[\x20\x09-\x0d]+", t) if x]
        fails = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 "D": bool(re.search("[#$%&*|]", t)), "E": any((b or "") == t and a < i for a, b, *_ in documents)}
        failing.append((i, lang or "", {k for k, v in fails.items() if v}))
    want, removed_in_all = {}, {}
    for part in {p for _, p, _ in failing}:
        for order in itertools.permutations("ABCDE"):
            left = [(i, f) for i, p, f in failing if p == part]
            for step, name in enumerate(order, 1):
                lost = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failed = [f for _, p, f in failing if p == part and name in f]
                want[part, "".join(order), step] = (len(left), len(lost), len(failed) - len(lost), sum(f == {name} for f in failed),
                                                    sum(i in good for i in lost), sum(i in toxic for i in lost))
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(lost)
    assert got == {k: (*v, removed_in_all[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_too_many_filters(spark):
    with pytest.raises(ValueError):
        filter_audit.audit(spark.range(1), F.lit("a"), {c: F.lit(True) for c in "ABCDEF"}, {})


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*fields):
    return sha(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def tree(digests):
    """The root of a list of digests, and for each the siblings before and after it at every height."""
    paths, at, level = [[] for _ in digests], list(range(len(digests))), digests
    while len(level) > 1:
        for path, a in zip(paths, at):
            run = level[a // 16 * 16:a // 16 * 16 + 16]
            path.append((run[:a % 16], run[a % 16 + 1:]))
        at = [a // 16 for a in at]
        level = [sha(*level[a:a + 16]) for a in range(0, len(level), 16)]
    return level[0], paths


@pytest.mark.parametrize("more", [0, 300])
def test_proofs_equal_a_plain_tree(spark, tmp_path, documents, more):
    rows = documents[:-1] + [(5000 + i, f"Text {i}", "en", "a", i) for i in range(more)] + [(9000 + i, "", "en", f"s{i}", 0) for i in range(more // 10)]
    got = sorted(tuple(x) for x in jobs.document_proofs(spark, stored(spark, tmp_path, rows)).collect())
    groups = {}
    for i, text, lang, source, n in rows:
        groups.setdefault(source, []).append((i, record(i, source, lang, n, text), (i, source, lang, n, text)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for rows_of in groups.values():
        rows_of.sort(key=lambda x: x[:2])
    subtrees = [tree([x[1] for x in groups[s]]) for s in order]
    root, tops = tree([t[0] for t in subtrees])
    want = []
    for s, (subroot, paths), top in zip(order, subtrees, tops):
        for (i, leaf, fields), path in zip(groups[s], paths):
            path = path + top
            end = leaf
            if zlib.crc32(str(i).encode()) % 5 == 0 and fields[4] is not None:
                end = record(*fields[:4], re.sub("[A-Z]", lambda m: m[0].lower(), fields[4]))
            for before, after in path:
                end = sha(*before, end, *after)
            want.append((i, leaf, subroot, root, sha(*[d for b, a in path for d in b + a]), end, end == root))
    assert got == sorted(want)
    assert {x[-1] for x in got} == {True, False}


def test_proofs_of_some_rows_and_of_none(spark, tmp_path):
    rows = spark.range(700).select(F.lit("g").alias("group"), F.col("id").alias("key"), merkle.record_digest(F.col("id")).alias("leaf"))
    merkle.write_manifest(rows, f"{tmp_path}/some")
    asked = spark.createDataFrame([("=g", 3), ("=g", 699), ("=g", 3), ("=h", 0)], "tree string, at bigint")
    proven = merkle.prove(spark, f"{tmp_path}/some", asked)
    found = proven.select("key", (merkle.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("holds")).collect()
    assert sorted(tuple(x) for x in found) == [(3, True), (699, True)]
    merkle.write_manifest(rows.limit(0), f"{tmp_path}/none")
    assert merkle.prove(spark, f"{tmp_path}/none").count() == 0


def test_documents_of_one_row_or_none(spark, tmp_path):
    one = stored(spark, tmp_path / "one", [(5, "a", "en", None, 1)])
    row = jobs.document_proofs(spark, one).first()
    assert row.leaf == row.subroot == row.root == record(5, None, "en", 1, "a") and row.proof_sha256 == sha() and row.verified
    none = stored(spark, tmp_path / "none", [])
    assert [job(spark, none).count() for job in (jobs.filter_interactions, jobs.document_proofs, jobs.toxic_documents)] == [0, 0, 0]


def test_sentences():
    texts = pa.array(["One. Two!  3.5 is?\nx", None, "", "no end", "\n"])
    data, cuts, firsts, *_ = toxicity._buckets(texts)
    said = [bytes(data[a:b]).decode() for a, b in zip(cuts, cuts[1:])]
    assert said == ["One.", " Two!", "  3.5 is?", "\n", "x", "no end", "\n"] and firsts.tolist() == [0, 5, 5, 5, 6, 7]


def test_slopes_lead_to_the_likeliest_labels():
    r = np.random.default_rng(2)
    n, documents = 900, np.repeat(np.arange(300), 3)
    column = r.integers(0, 4, n)  # one word in each sentence; only word 0 is toxic
    label = np.bincount(documents, column == 0, 300) > 0
    w, base, leak = toxicity.fit(label, documents, np.arange(n), column, np.zeros(300, int), 4)
    p = 1 / (1 + np.exp(-(w + base)))
    assert p[0] > 0.9 and p[1:].max() < 0.05 and leak < 0.05


def test_toxic_sentences_are_found_from_document_labels(spark):
    # Made-up texts: "grumblefoot" and "snarkwit" stand for insults.
    r = random.Random(6)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1200):
        said = [" ".join(r.choices(plain, k=8)).capitalize() + "." for _ in range(r.randint(1, 12))]
        if toxic := r.random() < 0.2:
            at = r.randrange(len(said))
            said[at] = said[at].replace(" ", f" {r.choice(['grumblefoot', 'Snarkwit'])} ", 1)
        rows.append((i, " ".join(said), int(toxic), "kept"))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, toxicity string")
    model = toxicity.train(table, table.where("doc_id < 800").select("doc_id", "toxic"))
    held = toxicity.score(table.where("doc_id >= 800"), model).collect()
    assert sum((x.toxicity >= 0.3) == (x.toxic == 1) for x in held) / len(held) > 0.99
    named = [s.sentence.lower() for x in held for s in x.offending]
    assert named and all("grumblefoot" in s or "snarkwit" in s for s in named)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x " * 500_000), (None, "grumblefoot"), (None, "grumblefoot")], "doc_id bigint, text string")
    found = [x.toxicity for x in toxicity.score(odd, model).collect()]
    assert found[0] == found[1] < 0.1 and found[3] == found[4] > 0.5 and 0 <= found[2] < 0.5
    untaught = toxicity.score(odd, toxicity.train(table, table.where("false").select("doc_id", "toxic")))
    assert max(x.toxicity for x in untaught.collect()) < 0.01
