"""Removal of repeated strings against a dictionary of all strings."""

import random

from storepulse.llm.repeats import later_single, remove_repeats, single_strings


def plain(rows, length):
    seen, out = {}, {}
    for doc_id, text in sorted((d, (t or "").encode()) for d, t in rows):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen.setdefault(text[i : i + length], (doc_id, i)) != (doc_id, i):
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        out[doc_id] = (len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone) if not x))
    return out


def test_equals_all_strings(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randrange(1, 9)))
    passages = [" ".join(word() for _ in range(pick.randrange(15, 60))) for _ in range(12)]
    rows = [(i, " ".join(pick.choice([word(), word(), word(), pick.choice(passages)]) for _ in range(pick.randrange(30)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "a" * 3000), (203, "a" * 99), (204, "a" * 100), (205, "xy" * 400), (206, rows[7][1]), (207, rows[7][1][3:])]
    rows += [(-5, rows[9][1]), (300, "\0" * 150 + "\n" * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS start")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    want = plain(rows, 100)
    assert {d: (got[d], want[d]) for d in want if got[d] != want[d]} == {}


def test_odd_rows(spark):
    text = "0123456789" * 9 + "abcdefghijklmn"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, 104)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_passage_of_many_documents(spark):
    pick = random.Random(5)
    word = lambda size: "".join(pick.choice("abcdefgh ") for _ in range(size))
    passage = word(230)
    rows = [(i, word(60) + passage[i % 3 :] + word(40)) for i in range(2600)]
    rows.append(rows[8])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == plain(rows[:-1], 100)


def test_only_the_first_of_equal_strings_is_held():
    first, late = None, []
    for doc_id in (1, 1, 2, 3):  # a repeated row is no later string
        ids, starts, first = later_single(single_strings([(doc_id, 5, b"x" * 100)], 100), first)
        late += zip(ids.tolist(), starts.tolist())
        assert first.shape == (4, 1)
    assert late == [(2, 5), (3, 5)]
