"""Line deduplication against a plain loop over the documents."""

import random

from storepulse.llm.lines import BLANKS, drop_repeated_lines

SCHEMA = "doc_id long, text string, n_lines string, other string"


def plain(rows):
    """Expected (text, n_lines, n_dropped) by doc_id, from a dictionary of first holders."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))
    first = {}
    for doc_id, text in sorted((d, t or "") for d, t in rows if d is not None):
        for line in text.split("\n"):
            first.setdefault(key(line), doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(key(x)) < 10 or first[key(x)] == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def check(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "clash", "x") for d, t in rows], SCHEMA)
    got = drop_repeated_lines(docs, **options).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == plain(rows)
    assert all(r.other == "x" for r in got) and len(got) == len(rows)


def test_odd_lines(spark):
    long = "\n".join(f"line number {i} of a long text" for i in range(3000))
    check(spark, [
        (5, "A common notice\nonly here, once\nshort"), (1, "\t a COMMON notice \r\nshort\n"), (9, None), (8, ""),
        (2, "a common notice\na common notice"), (3, "É common notice\né common notice"), (4, long), (7, long + "\nend of it all"),
        (None, "a common notice"), (6, "a common notice\n\n\n"),
    ])


def test_many_batches_equal_one(spark):
    pick = random.Random(3)
    rows = [(i, "\n".join(f"sentence no {pick.randrange(40)}" for _ in range(pick.randrange(6)))) for i in range(60)]
    check(spark, rows, batches=1)
    check(spark, rows, batches=7)


def test_repeated_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a line to keep"), (1, "a line to keep"), (2, "a line to keep")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()) == [(1, "a line to keep")] * 2 + [(2, "")]
    assert drop_repeated_lines(docs.limit(0)).collect() == []
