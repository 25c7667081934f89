"""Encoding against the tokenizer library, and an exact round trip."""

import random

import numpy as np

from storepulse.llm.bpe import decode, encode, load_vocabulary


def check(spark, rows, **options):
    docs = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, tokens string")
    got = decode(encode(docs, **options)).collect()
    encoder = load_vocabulary(None)[0]
    key = lambda x: (x[0] is None, x[0] or 0, x[1])
    want = [(d, t or "") for d, t in rows]
    assert sorted(((r.doc_id, bytes(r.decoded).decode()) for r in got), key=key) == sorted(want, key=key)
    ids = {(r.doc_id, bytes(r.decoded).decode()): np.frombuffer(r.tokens, "<u4").tolist() for r in got}
    assert ids == {(d, t): encoder.encode_ordinary(t) for d, t in want}
    assert all(r.n_tokens == len(r.tokens) // 4 for r in got)


def test_odd_texts(spark):
    check(spark, [(1, None), (2, ""), (3, "<|endoftext|> it's"), (4, "  \n\n  x  \t"), (5, "naïve 東京 🙂👍"), (5, "same id"), (6, "a" * 5000), (None, "no id")])


def test_chunks_do_not_change_the_ids(spark):
    pick = random.Random(5)
    parts = ["word", " ", "  ", "\n", "it's", "42", "!?", "é", "東", "🙂", " ", "'ll"]
    rows = [(i, "".join(pick.choice(parts) for _ in range(pick.randrange(400)))) for i in range(60)]
    rows += [(100, "x" * 700), (101, " " * 500 + "y"), (102, "ab " * 300), (102, "ab " * 300), (None, "cd " * 300)]
    check(spark, rows, chunk=64, overlap=16)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs)).collect() == []
