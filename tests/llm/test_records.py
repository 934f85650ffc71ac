"""Chat windows, archives, page texts and neighbours on small made-up rows."""

import base64
import glob
import gzip
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from cellar.llm import chat, html_text, neighbours, warc
from cellar.llm.html_blocks import leaf_blocks
from cellar.llm.page_layouts import labelled_pages


@pytest.mark.parametrize("budget, history", [(1024, 256), (40, 12), (5, 1)])
def test_chat_windows_read_back(spark, budget, history):
    # Made-up turns; some spell out control strings.
    talks = {1: [("system", "Be <|end|> kind"), *[(["user", "assistant"][i % 2], "word <\\| <|start|> " * (i % 7)) for i in range(41)]],
             2: [("system", "only")], 3: [("assistant", "😀<"), ("user", "|>")], None: [("user", None), (None, "x")]}
    rows = [(c, i, role, text) for c, t in talks.items() for i, (role, text) in enumerate(t)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), budget, history)
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for c, turns in talks.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    for w in windows.where("conv_id = 1").collect():
        assert w.text.startswith("<|start|>system")
        assert w.tokens <= budget or w.turns - w.repeated == 1 or w.window == 0 and w.turns == 2


def test_long_conversations_are_placed_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK", 50)
    r = random.Random(6)
    sizes = {c: [r.choice([1, 4, 9, 9, 90]) for _ in range(120)] for c in (1, None)}  # made-up turns of so many words
    rows = [(c, i, "user", "w " * n) for c, s in sizes.items() for i, n in enumerate(s)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), 60, 20)
    for c, s in sizes.items():
        own, used = [], 41
        for n in s:
            if used + n + chat.TURN_TOKENS > 40:
                own.append(0)
                used = 0
            own[-1] += 1
            used += n + chat.TURN_TOKENS
        got = sorted((w.window, w.turns - w.repeated) for w in windows.collect() if w.conv_id == c)
        assert got == list(enumerate(own))
    # Texts are gathered by window only, as a whole conversation may not fit a task.
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    gathered = [x for x in plan.splitlines() if "collect_list" in x and "piece" in x]
    assert gathered and all(re.search(r"Aggregate \[conv_id#\w+, window#", x) for x in gathered)


def digest(b):
    return base64.b32encode(hashlib.sha1(b).digest()).decode()


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "a"), (2, "v\r\nX: y", "a"), (3, None, None), (4, "w", ""), (5, "é", "b" * 70_000), (None, "n", "a")]
    path = str(tmp_path / "w")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {r.page_id: tuple(r)[1:] for r in warc.stored_pages(warc.read_archives(spark, path)).collect()}
    a, none, b = digest(b"a"), digest(b""), digest(b"b" * 70_000)
    assert got == {1: (1, a, "revisit", 2), 2: (1, a, "response", None), 3: (0, none, "revisit", 4),
                   4: (0, none, "response", None), 5: (70_000, b, "response", None), None: (1, a, "revisit", 2)}
    files = []
    for f in glob.glob(path + "/part-*"):
        with open(f, "rb") as x:
            files.append(gzip.decompress(x.read()))  # as any gzip reader would
    assert sum(f.count(b"WARC/1.1\r\n") for f in files) == len(pages)


def test_archives_are_cut_by_bytes(spark, tmp_path):
    r = random.Random(8)
    # Made-up pages that hardly compress; the last is larger than a file should be.
    pages = [(i, "u", "".join(chr(r.randrange(33, 127)) for _ in range(n))) for i, n in enumerate([3000] * 40 + [10] * 40 + [30_000])]
    path = str(tmp_path / "w")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1), path, 10_000)
    sizes = []
    for f in glob.glob(path + "/part-*"):
        with open(f, "rb") as x:
            sizes.append(len(x.read().replace(warc.NOTHING, b"")))
    assert len(sizes) > 12 and sorted(sizes)[-2] <= 10_000 < max(sizes) < 31_000
    got = warc.stored_pages(warc.read_archives(spark, path)).orderBy("page_id").collect()
    assert [(x.page_id, x.payload_bytes, x.payload_digest) for x in got] == [(i, len(t), digest(t.encode())) for i, _, t in pages]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_of_damaged_archives(packed):
    texts = [f"page {i} ".encode() * 40 for i in range(5)]
    records = [warc._record(i, "u", t, hashlib.sha1(t).digest(), i, "2026-01-01T00:00:00Z") for i, t in enumerate(texts)]
    parts = [gzip.compress(r, mtime=0) for r in records] if packed else records
    found = lambda b: [(x["kind"], x.get("record_id")) for x in warc.salvage(b)]
    page = lambda i: ("record", f"<urn:page:{i}>")
    assert found(b"".join(parts)) == [page(i) for i in range(5)]
    # Deliberately damaged: a changed byte in the second record, bytes between records, a cut end.
    hurt = parts[1][:-40] + bytes([parts[1][-40] ^ 1]) + parts[1][-39:]
    data = parts[0] + hurt + parts[2] + b"junk" + parts[3] + parts[4][:-9]
    assert found(data) == [page(0), ("gap", None), page(2), ("gap", None), page(3), ("gap", None)]
    assert sum(x["length"] for x in warc.salvage(data)) == len(data)
    assert found(b"") == [] and found(b"no archive") == [("gap", None)]


def test_many_records_in_one_member():
    records = [warc._record(i, "u", b"p%d" % i, hashlib.sha1(b"p%d" % i).digest(), i, "2026-01-01T00:00:00Z") for i in range(5)]
    found = lambda b: [(x["kind"], x.get("record_id")) for x in warc.salvage(b)]
    page = lambda i: ("record", f"<urn:page:{i}>")
    data = gzip.compress(b"".join(records)) + gzip.compress(b"") + gzip.compress(records[0])
    assert found(data) == [*map(page, range(5)), page(0)]
    # Deliberately damaged: the second record has another payload than its digest says.
    hurt = gzip.compress(records[0] + records[1].replace(b"p1", b"q1") + b"".join(records[2:]))
    assert found(hurt + data) == [page(0), ("gap", None), *map(page, [2, 3, 4, 0, 1, 2, 3, 4, 0])]
    assert sum(x["length"] for x in warc.salvage(hurt)) == len(hurt)


def test_headers_of_any_length():
    url = "http://made.up/" + "x" * (2 << 20)
    record = warc._record(1, url, b"a", hashlib.sha1(b"a").digest(), 1, "2026-01-01T00:00:00Z")
    assert [x.get("target_uri") for x in warc.salvage(gzip.compress(record) + record)] == [url, url]
    # Deliberately damaged: a header that breaks off before the next record.
    assert [(x["kind"], x["start"]) for x in warc.salvage(record[:99] + b"\r\n" + record)] == [("gap", 0), ("record", 101)]


@pytest.mark.parametrize("page, texts", [
    ("<p>So <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.", ["So x=2 holds."]),
    ("<p>See <svg><title>t</title><path d='M0'/><text>Fig</text></svg> here.", ["See Fig here."]),
    ("<svg class='icon'><path d='M0'/><p>One.<p>Two.", ["One.", "Two."]),
    ("<p>One.<object data='x'><p>Two.<video><p>Three.<canvas>", ["One.", "Two.", "Three."]),
    ("<p>One.<video>No player</video><p>Two.<script>x", ["One.", "Two."])])
def test_text_in_and_after_embedded_content(page, texts):
    assert [b.text for b in leaf_blocks(page)] == texts


@pytest.fixture(scope="module")
def model():
    return html_text.layout_model()


def test_main_text_of_unseen_layouts(model):
    right = total = 0
    for page, main in labelled_pages(300, seed=99):
        blocks = leaf_blocks(page)
        right += sum(k == (b.text in main) for b, k in zip(blocks, model.main(blocks)))
        total += len(blocks)
    assert right / total > 0.99


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>Fish &amp;\n <b>chips</b>", "Fish & chips"),
    ('<script>"</p>"</script><nav><a href="/">Home</a></nav><article><h1>A</h1><p>One.<p>Two<br>three.</article><footer>© x</footer>',
     "A\nOne.\nTwo three."),
    ('<article><p>Text.</p><section class="comments"><p>Nice one, thanks.</p></section></article>', "Text.")])
def test_main_text(spark, model, page, text):
    got = html_text.extract_text(spark.createDataFrame([(page, "old")], "html string, text string"), model).first()
    assert (got.text, got.n_chars) == (text, len(text))


def test_neighbours(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 8)).round(3)
    x[100:200] = x[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [1.0, None] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    for size, least in ((2000, 1.0), (150, 0.9)):
        got = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=7, part_size=size).orderBy("query_id", "rank").collect()
        assert len(got) == 45 * 7
        found = 0
        for q in range(45):
            s = x @ x[20 * q]
            s[20 * q] = -np.inf
            want = np.lexsort((np.arange(900), -s.round(12)))[:7].tolist()
            rows = got[7 * q:7 * q + 7]
            assert np.allclose([r.score for r in rows], [s[r.vec_id] for r in rows])
            found += len({r.vec_id for r in rows} & set(want))
        assert found / (45 * 7) >= least
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pages_of_open_tags_end_in_time():
    """Made-up pages of a megabyte, for which time must not grow with the square of the length."""
    start = time.monotonic()
    for part, after in (("<p ", ""), ("<p ", '">'), ('<p "', ""), ("<!", ""), ("<a", ""), ("<script></script ", ""), ("<b>", "</i>" * 50_000)):
        page = f"<p>first</p>{part * (1_000_000 // len(part))}{after}"
        assert leaf_blocks(page)[0].text == "first"
    assert time.monotonic() - start < 60


def test_labels_are_the_most_probable_of_all():
    """Viterbi's labels score as much as the best of all labellings, under made-up weights."""
    r = random.Random(8)
    for _ in range(40):
        texts = [r.choice(["One. ", "menu ", "a b c d e f. "]) * r.randint(1, 4) for _ in range(r.randint(1, 8))]
        blocks = leaf_blocks("".join(r.choice(["<p>{}</p>", "<li>{}</li>", "<h2><a href=x>{}</a></h2>"]).format(t) for t in texts))
        names = html_text.features(blocks)
        model = html_text.BlockLabels({x: r.gauss(0, 1) for x in sorted(set().union(*names))},
                                      np.array([[r.gauss(0, 1) for _ in "ab"] for _ in "ab"]))

        def score(labels):
            own = sum(model.weights[x] for label, f in zip(labels, names) if label for x in f)
            return own + sum(model.steps[int(a), int(b)] for a, b in zip(labels, labels[1:]))

        best = max(score(labels) for labels in itertools.product([False, True], repeat=len(blocks)))
        assert score(model.main(blocks)) == pytest.approx(best)
