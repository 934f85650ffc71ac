"""Encoding, similarity, decontamination, quality and sharding against plain versions on small made-up rows."""

import collections
import hashlib
import os
import random
import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellar.llm import bpe, decontamination, jobs, quality, sharding, shingle_join, token_counts

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD = [None, "", " ", "a", "\t\n", "it's 'LL ...!!! 123", "ΑΣ é é <|endoftext|> x", "word " * 20_000, "a\x1cb\0c"]


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def made_up():
    r = random.Random(1)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(1, 9))) for _ in range(400)]
    texts = [" ".join(r.choices(words, k=r.choice([3, 6, 40, 200]))) for _ in range(60)]
    for t in list(texts):
        w = t.split()
        for _ in range(r.randrange(4)):  # copies with a few words changed
            v = list(w)
            for _ in range(r.randrange(4)):
                v[r.randrange(len(v))] = r.choice(words)
            texts.append(" ".join(v).capitalize())
    return texts + ODD + ODD


def test_encoding_equals_the_library(spark, made_up):
    got = bpe.encode_and_decode(frame(spark, made_up), jobs.word_tokenizer()).orderBy("doc_id").collect()
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row, text in zip(got, made_up, strict=True):
        want = known.encode(text or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == known.decode(want, skip_special_tokens=False)


def test_encoding_of_characters_of_any_unicode_version():
    """Every character to U+30FFF, and marks that normal forms put in order."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    letters = [chr(c) for c in range(0x31000) if not 0xD800 <= c < 0xE000]
    marks = [c for c in letters if unicodedata.category(c)[0] == "M"]
    texts = [f"a{c}b's {c}{c}" for c in letters] + [f"x{m}\u0321" for m in marks] + [f"x{m}\u0301 <|endoftext|>" for m in marks]
    want = [x.ids for x in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert bpe.WordBpe(definition).encode(texts).to_pylist() == want


def test_digests_and_sizes_of_documents(spark, made_up, tmp_path):
    frame(spark, made_up).write.parquet(f"{tmp_path}/documents.parquet")
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in jobs.token_round_trip(spark, str(tmp_path)).collect():
        ids = known.encode(made_up[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), sha(" ".join(map(str, ids))), sha(known.decode(ids, skip_special_tokens=False)))
    for row in jobs.document_shards(spark, str(tmp_path)).collect():
        text = (made_up[row.doc_id] or "").encode()
        assert row["size"] == len(text) + 8 and row.text_crc32 in ({zlib.crc32(text)} if text else {0, None})


def plain_groups(texts):
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((group[i], group[j]))
                group = [x if g == y else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_similar_groups_equal_brute_force(spark, made_up):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(frame(spark, made_up)).collect()}
    want = plain_groups(made_up)
    assert got == want
    kept = {r.doc_id for r in shingle_join.one_of_each_group(frame(spark, made_up)).collect()}
    assert kept == {i for i, (_, g) in want.items() if i == g}


def test_large_groups_are_compared_in_blocks(spark, made_up, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    monkeypatch.setattr(shingle_join, "COMMON", 2)
    got = {r.doc_id: r.component_id for r in shingle_join.similar_groups(frame(spark, made_up)).collect()}
    assert got == {i: g for i, (_, g) in plain_groups(made_up).items()}


def test_no_documents(spark):
    none = frame(spark, [])
    assert shingle_join.similar_groups(none).count() == 0
    assert shingle_join.one_of_each_group(none).count() == 0
    assert bpe.encode_and_decode(none, jobs.word_tokenizer()).count() == 0
    assert sharding.shard_documents(none).count() == 0


def test_leaks_with_edits(spark):
    r = random.Random(2)
    say = lambda n: "".join(r.choices("etaoin shrdlu", k=n)).strip()
    items = [say(n) for n in (40, 120, 300)]
    changed = list(items[1])
    for i in r.sample(range(len(changed)), len(decontamination.plain(items[1])) // 11):
        changed[i] = "x"
    texts = [say(900), say(400) + items[0].upper() + say(50), say(99) + "".join(changed), items[2], items[2][:150], *ODD]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, None), (8, "a")], "item_id bigint, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark).where(F.size("leaks") > 0)
    want = {1: [0], 2: [1], 3: [2]}
    for i, t in enumerate(texts):
        if re.search(r"\ba\b", decontamination.plain(t or "")):
            want.setdefault(i, []).append(8)
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == want
    assert decontamination.find_leaks(frame(spark, texts), benchmark.limit(0)).where(F.size("leaks") > 0).count() == 0


def test_large_benchmarks_are_searched_part_by_part(spark, monkeypatch):
    r = random.Random(9)
    items = ["".join(r.choices("etaoinshrdlu ", k=60)) for _ in range(12)]  # made-up items
    texts = [f"{items[i]} and {items[-i]}" for i in range(12)] + ODD
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    leaks = lambda found: [(x.doc_id, x.leaks) for x in found.orderBy("doc_id").collect()]
    want = leaks(decontamination.find_leaks(frame(spark, texts), benchmark))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    found = decontamination.find_leaks(frame(spark, texts), benchmark)
    assert leaks(found) == want and sum(len(x) for _, x in want) == 22
    # A task holds one part of the benchmark at a time.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_short_items_are_found_word_for_word(spark):
    # Made-up questions and texts.
    items = ["Who wrote Emma?", "2+2", "art", "什么是光", "a question of more than 25 characters", " "]
    texts = ["Quiz: who  wrote\nEmma? Austen.", "who wrote Emmas?", "12+2 and 2+21", "is 2+2=4", "party, start", "Art!", "请问什么是光呢",
             "who wrote", "emma?", "art: A question of more then 25 characters"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.leaks] for r in found] == [
        [(0, 0)], [], [], [(1, 0)], [], [(2, 0)], [(3, 0)], [], [], [(2, 0), (4, 1)]]


def test_edit_distance_equals_plain_one():
    r = random.Random(3)
    for _ in range(1500):
        p, t = ("".join(r.choices("abc", k=r.randrange(*k))) for k in ((1, 14), (0, 25)))
        row = [0] * (len(t) + 1)
        for i, a in enumerate(p, 1):
            new = [i]
            for j, b in enumerate(t, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        budget = r.randrange(len(p) + 1)
        assert decontamination.Passage(p, budget).distance(t) == (min(row) if min(row) <= budget else None)


def test_grades_of_unseen_documents(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    grades = jobs.label_grades(spark.read.parquet(f"{tables}/labels.parquet")).where("grade IS NOT NULL")
    model = quality.train(documents, grades.where("doc_id % 2 = 0"))
    held = quality.grade(documents, model).join(grades.where("doc_id % 2 = 1"), "doc_id").collect()
    share = lambda rows, least: sum(r.tails[-1] >= least for r in rows) / len(rows)
    assert share([r for r in held if r.grade == 2], 0.25) > 0.98
    assert share([r for r in held if r.grade == 0], 0.5) < 0.3
    assert all(a >= b for r in held for a, b in zip(r.tails, r.tails[1:]))


def test_telling_features_equal_a_plain_count(spark):
    r = random.Random(10)
    grade = [r.randrange(3) for _ in range(200)]
    # Made-up features: the first goes with the best grade, the second with the worst, the others with none.
    rows = [(i, g, b, float(r.randrange(1, 4))) for i, g in enumerate(grade) for b in range(12)
            if r.random() < (0.9 if b == 0 and g == 2 or b == 1 and g == 0 else 0.3)]
    want = set()
    for b in range(12):
        value = np.zeros(200)
        for i, _, _, v in (x for x in rows if x[2] == b):
            value[i] = v
        for k in (1, 2):
            better = np.array(grade) >= k
            together = (value * (better - better.mean()) / better.std()).sum()
            if abs(together) >= 4 * value.std() * 200**0.5:
                want.add(b)
    each = spark.createDataFrame(rows, "text bigint, grade int, bucket int, value float")
    counts = {g: grade.count(g) for g in range(3)}
    assert {x.bucket for x in quality.telling_features(each, counts, 4.0).collect()} == want == {0, 1}
    assert quality.telling_features(each.withColumn("grade", F.lit(0)), {0: 200}, 4.0).count() == 0


def test_grading_without_ratings_or_text(spark):
    none = spark.createDataFrame([], "doc_id bigint, grade int")
    assert quality.select(frame(spark, ODD), none).count() == len(ODD)


def test_shards_move_only_into_the_new_one(spark, made_up):
    rows = sharding.shard_documents(frame(spark, made_up * 3), 5).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    more = {r.doc_id: r.shard for r in sharding.shard_documents(frame(spark, made_up * 3), 6).collect()}
    assert more == {r.doc_id: r.grown_shard for r in rows}


def test_heavier_shards_get_more(spark):
    shard = sharding.rendezvous_shard(F.col("id"), [1, 3])
    assert 0.72 < spark.range(20_000).select(F.avg(shard)).first()[0] < 0.78


def test_counts_follow_changes(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {"v1": f.read()}
    columns = "op string, source string, lang string, text string, old_source string, old_lang string, old_text string"
    batches = [[("insert", "a", "en", "one two", None, None, None), ("insert", "b", None, None, None, None, None),
                ("insert", "b", "en", "x", None, None, None), ("?", "a", "en", "x", None, None, None)],
               [(" Revise", "a", "en", "one two three", "a", "en", "one two"), ("delete", None, None, None, "b", "en", "x")]]
    for n, batch in enumerate(batches):
        signed = token_counts.signed_texts(spark.createDataFrame(batch, columns))
        assert token_counts.commit(signed, str(tmp_path), f"batch {n}", ranks)
        assert not token_counts.commit(signed, str(tmp_path), f"batch {n}", ranks)
    assert sorted(tuple(r) for r in token_counts.totals(spark, str(tmp_path)).collect()) == [
        ("a", "en", "v1", 1, 3), ("b", None, "v1", 1, 0)]


def test_corpus_counts_by_changes_equal_a_direct_count(spark, tables, monkeypatch):
    commit, added, signs = token_counts.commit, [], []

    def watched(texts, *args):
        signs.append({r.sign for r in texts.select("sign").distinct().collect()})
        added.append(commit(texts, *args))

    monkeypatch.setattr(token_counts, "commit", watched)
    got = jobs.corpus_token_counts(spark, tables)
    assert added == [True, True, False] and signs == [{1}, {1, -1}, {1, -1}]
    documents = spark.read.parquet(f"{tables}/documents.parquet").withColumn("sign", F.lit(1))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        want = token_counts.count_changes(documents, {"byte_bpe_50k": f.read()})
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in want.collect()}


def test_tokens_of_long_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encoding = token_counts._encoding("v1", f.read())
    for space in (" " * 12_000, "\n \u3000" * 4000, "\x1c " * 9000):
        for text in (f"a{space}b", f"a{space}", f"{space}1 {space}\n!", space):
            assert token_counts.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_counts.count_tokens(encoding, " " * 1_000_000 + "x" * 1_000_000) > 1


def test_stages_keep_columns_that_operators_also_use(spark, tmp_path):
    r = random.Random(8)
    texts = [" ".join(r.choices("abcdefghij", k=30)) for _ in range(20)]
    names = ["expected_grade", "tails", "leaks", "_set", "_grouped", "_part", "_first", "_set_"]
    docs = frame(spark, texts + texts[:5]).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, texts[7])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage, left in ((corpus_pipeline.keep_good, range(25)), (corpus_pipeline.keep_one_of_similar, range(20)),
                        (corpus_pipeline.drop_leaks, set(range(20)) - {7})):
        docs = stage(spark, docs, str(tmp_path))
        assert sorted(tuple(x) for x in docs.select("doc_id", *names).collect()) == [(i, *[f"{n}{i}" for n in names]) for i in sorted(left)]


def test_one_large_group_of_loosely_similar_texts(spark, monkeypatch):
    """Made-up texts that share most of their wording, few of them enough to be linked: rows follow the texts, not their pairs."""
    r = random.Random(9)
    shared = [" ".join(r.choices([f"w{i}" for i in range(900)], k=12)) for _ in range(40)]
    texts = [" . ".join(s if r.random() < 0.87 else f"x{r.random()}" for s in shared) for _ in range(300)]
    rows = {}
    for name in ("_likeliest", "_undecided", "_joining"):
        def counted(members, made=getattr(shingle_join, name), name=name):
            found = made(members).checkpoint()
            rows[name] = found.count()
            return found
        monkeypatch.setattr(shingle_join, name, counted)
    got = {x.doc_id: x.component_id for x in shingle_join.similar_groups(frame(spark, texts)).collect()}
    want = {i: g for i, (_, g) in plain_groups(texts).items()}
    assert got == want and 1 < len(set(want.values())) < len(texts)
    assert all(n <= 10 * len(texts) for n in rows.values()) and rows["_joining"] < len(texts)


def test_shingle_sets_of_odd_texts():
    _, begins = shingle_join.shingle_sets(pa.array(ODD, pa.string()))
    assert (begins[1:] - begins[:-1]).tolist() == [0, 0, 0, 1, 0, 1, 1, 1, 1]
