import pytest

from cellar.operators import cells as W
from cellar.plans import cell_jobs as J
from tests.oracle import assert_same


CASES = [
    (J.cells_put, J.CELLS_AFTER_PUTS_SQL),
    (J.cells_to_table, J.CELL_TABLE_SQL),
    (J.cells_exists, J.ROW_EXISTS_SQL),
    (J.cells_scan, J.FIRST_SCAN_PAGE_SQL),
    (J.cells_prefix_scan, J.PREFIX_FF_SQL),
    (J.cells_versions, J.STAT_VERSIONS_SQL),
    (J.cells_column_slice, J.HIST_COLUMN_SLICE_SQL),
    (J.cells_filter_rows, J.HIGH_SCORE_ROWS_SQL),
    (J.cells_delete, J.CELLS_AFTER_DELETES_SQL),
    (J.cells_increment, J.INCREMENT_RESULTS_SQL),
    (J.cells_append, J.APPENDED_VALUES_SQL),
    (J.cells_check_and_put, J.CHECK_RESULTS_SQL),
    (J.cells_retention, J.RETAINED_CELLS_SQL),
    (J.cells_drop_family, J.WITHOUT_HIST_SQL),
    (J.cells_split_ranges, J.SPLIT_RANGE_SIZES_SQL),
    (J.cells_scan_all_pages, J.SCAN_PAGES_SQL),
    (J.cells_per_day, J.CELLS_PER_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), odd_tables, sql)


def test_balanced_split_keys(spark, tables):
    splits = sorted((r.idx, bytes(r.split_key)) for r in J.cells_balanced_split_keys(spark, tables).collect())
    assert [i for i, _ in splits] == list(range(1, 16))
    keys = sorted({bytes(r.row_key) for r in spark.read.parquet(f"{tables}/cells.parquet").select("row_key").collect()})
    bounds = [k for _, k in splits]
    assert bounds == sorted(set(bounds)) and all(b in keys for b in bounds)
    edges = [None] + bounds + [None]
    r = len(keys)
    for lo, hi in zip(edges, edges[1:]):
        n = sum(1 for k in keys if (lo is None or k >= lo) and (hi is None or k < hi))
        assert int(0.9 * r / 16) <= n <= -int(-1.1 * r / 16)


def test_scan_resume_walks_all_rows(spark, tables):
    cells = spark.read.parquet(f"{tables}/cells.parquet")
    seen, after = [], None
    while True:
        page = W.scan(cells, None, None, None, 40, after)
        keys = sorted({bytes(r.row_key) for r in page.select("row_key").collect()})
        if not keys:
            break
        seen += keys
        after = keys[-1]
    assert seen == sorted({bytes(r.row_key) for r in cells.select("row_key").collect()})


def test_mutations_against_dictionary_model(spark):
    # Small made-up batch checked against a plain dictionary of cells.
    cells = spark.createDataFrame([(b"r1", "f", b"a", 1, b"1"), (b"r1", "f", b"a", 2, b"5"),
                                   (b"r2", "f", b"b", 1, b"x"), (b"\xff", "g", b"c", 3, b"y")],
                                  "row_key binary, family string, qualifier binary, ts long, value binary")
    schema = ("seq long, op string, row_key binary, family string, qualifier binary, ts long, value binary, "
              "condition struct<family:string,qualifier:binary,compare_op:string,expected:binary>")
    muts = spark.createDataFrame([
        (1, "put", b"r3", "f", b"a", 7, b"new", None),
        (2, "increment", b"r1", "f", b"a", None, b"2", None),
        (3, "increment", b"r1", "f", b"a", None, None, None),
        (4, "append", b"r2", "f", b"b", None, b"z", None),
        (5, "delete_row", b"\xff", None, None, None, None, None),
        (6, "check_and_put", b"r1", "f", b"q", 9, b"ok", ("f", b"a", "EQUAL", b"5")),
        (7, "check_and_put", b"r1", "f", b"q", 10, b"no", ("f", b"a", "LESS", b"5")),
        (8, "delete_column", b"r3", "f", b"a", None, None, None),
    ], schema)
    out = {(bytes(r.row_key), r.family, bytes(r.qualifier), r.ts): bytes(r.value)
           for r in W.mutate_rows(cells, muts, 100).collect()}
    assert out == {
        (b"r1", "f", b"a", 1): b"1", (b"r1", "f", b"a", 2): b"5", (b"r1", "f", b"a", 100): b"8",
        (b"r2", "f", b"b", 1): b"x", (b"r2", "f", b"b", 100): b"xz",
        (b"r1", "f", b"q", 9): b"ok",
    }
    inc = sorted((r.seq, r.result) for r in W.increment(cells, muts.where("op = 'increment'")).collect())
    assert inc == [(2, 7), (3, 8)]


def test_running_sum_spans_partitions(spark):
    import random

    from cellar.operators.relational import running_sum

    random.seed(3)
    # One hot group and many small ones, with null amounts mixed in.
    rows = [("hot" if random.random() < 0.5 else f"g{random.randint(0, 40)}", i,
             None if random.random() < 0.2 else random.randint(-5, 9)) for i in range(3000)]
    rows += [("nulls", 5000 + i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, seq long, v long")
    got = {r.seq: r.running for r in running_sum(df, ["g"], ["seq"], "v", partitions=7).collect()}
    totals, want = {}, {}
    for g, seq, v in sorted(rows, key=lambda r: r[1]):
        if v is not None:
            totals[g] = totals.get(g, 0) + v
        want[seq] = totals.get(g)
    assert got == want


def test_row_sizes(spark, tables):
    assert_same(J.cells_row_sizes(spark, tables), tables, J.ROW_SIZES_SQL)


def _model(base, muts, now):
    """Plain-Python statement of an ordered mutation batch (the rules of ``mutate_rows``)."""
    def newest(cells, col):
        vs = [(ts, v) for (r, f, q, ts), (v, _) in cells.items() if (r, f, q) == col]
        return max(vs) if vs else None

    def as_int(b):
        t = b.decode()
        return int(t) if t.lstrip("-").isdigit() and t.count("-") <= 1 and not t.startswith("+") else None

    base_cells = {k: (v, -1) for k, v in base.items()}
    writes = []
    incs, apps = {}, {}
    ops = {"LESS": lambda a, b: a < b, "EQUAL": lambda a, b: a == b, "GREATER": lambda a, b: a > b}
    for seq, op, r, f, q, ts, v, cond in muts:
        if op == "put":
            writes.append(((r, f, q, now if ts is None else ts), v, seq))
        elif op == "check_and_put":
            cf, cq, cop, exp = cond
            n = newest(base_cells, (r, cf, cq))
            ok = (n is None) if exp is None else (n is not None and cop in ops and ops[cop](n[1], exp))
            if ok:
                writes.append(((r, f, q, now if ts is None else ts), v, seq))
        elif op == "increment":
            incs.setdefault((r, f, q), []).append((seq, 1 if v is None else as_int(v)))
        elif op == "append":
            apps.setdefault((r, f, q), []).append((seq, v or b""))
    for col, reqs in incs.items():
        n = newest(base_cells, col)
        start = (as_int(n[1]) if n else None) or 0
        amounts = [a for _, a in reqs if a is not None]
        total = start + sum(amounts) if amounts else None
        writes.append(((*col, now), str(total).encode() if total is not None else None, max(s for s, _ in reqs)))
    for col, reqs in apps.items():
        n = newest(base_cells, col)
        val = (n[1] if n else b"") + b"".join(x for _, x in sorted(reqs))
        writes.append(((*col, now), val, max(s for s, _ in reqs)))
    winners = dict(base_cells)
    for coord, v, seq in writes:
        if coord not in winners or winners[coord][1] < seq:
            winners[coord] = (v, seq)
    out = {}
    for (r, f, q, ts), (v, seq) in winners.items():
        gone = False
        for dseq, op, dr, df, dq, dts, _, _ in muts:
            if not op.startswith("delete_") or dseq <= seq or dr != r:
                continue
            within = dts is None or ts <= dts
            if op == "delete_row" and within:
                gone = True
            elif op == "delete_family" and df == f and within:
                gone = True
            elif op == "delete_family_version" and df == f and dts is not None and ts == dts:
                gone = True
            elif op == "delete_columns" and (df, dq) == (f, q) and within:
                gone = True
            elif op == "delete_column" and (df, dq) == (f, q):
                target = dts if dts is not None else newest(winners, (r, f, q))[0]
                gone = gone or ts == target
        if not gone:
            out[(r, f, q, ts)] = v
    return out


def test_random_batches_against_dictionary_model(spark):
    import random

    random.seed(11)
    rows, fams, quals = [b"r1", b"r2", b"\\xff"], ["f", "g"], [b"a", b"b"]
    cell_schema = "row_key binary, family string, qualifier binary, ts long, value binary"
    mut_schema = ("seq long, op string, row_key binary, family string, qualifier binary, ts long, value binary, "
                  "condition struct<family:string,qualifier:binary,compare_op:string,expected:binary>")
    ops = ["put", "put", "increment", "append", "check_and_put", "delete_row", "delete_family",
           "delete_family_version", "delete_columns", "delete_column"]
    for trial in range(2):
        base = {}
        for _ in range(12):
            base[(random.choice(rows), random.choice(fams), random.choice(quals), random.randint(1, 6))] = \
                str(random.randint(0, 9)).encode()
        muts = []
        for seq in range(1, 16):
            op = random.choice(ops)
            r, f, q = random.choice(rows), random.choice(fams), random.choice(quals)
            ts = None if random.random() < 0.4 else random.randint(1, 8)
            v = str(random.randint(0, 9)).encode()
            cond = None
            if op == "increment" and random.random() < 0.3:
                v = None
            if op == "check_and_put":
                cond = (random.choice(fams), random.choice(quals), random.choice(["LESS", "EQUAL", "GREATER", "NO_OP"]),
                        None if random.random() < 0.3 else str(random.randint(0, 9)).encode())
            if op == "delete_row":
                f = q = None
            if op in ("delete_family", "delete_family_version"):
                q = None
            if op == "delete_family_version" and ts is None:
                ts = random.randint(1, 6)
            if op.startswith("delete_"):
                v = None
            muts.append((seq, op, r, f, q, ts, v, cond))
        cells = spark.createDataFrame([(*k, v) for k, v in base.items()], cell_schema)
        mdf = spark.createDataFrame(muts, mut_schema)
        got = {(bytes(r.row_key), r.family, bytes(r.qualifier), r.ts): bytes(r.value) if r.value is not None else None
               for r in W.mutate_rows(cells, mdf, 100).collect()}
        assert got == _model(base, muts, 100), trial
