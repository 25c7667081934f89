"""The corpus pipeline on a few made-up documents with one case for each stage."""

import hashlib

from corpus_pipeline import STAGES, language


def test_stages(spark):
    story = " ".join(f"story{i} about{i % 7}" for i in range(60))
    rows = [
        (1, story, "en", "a"), (2, story + " end", None, "a"), (3, "12345 !!", "en", "a"), (4, None, None, None),
        (5, "a line that all have\nnumber five has this", "en", "b"), (6, "a line that all have\nsix has something else", "en", "b"),
    ]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    columns, seen = docs.columns, {}
    for name, stage in STAGES:
        docs = spark.createDataFrame(stage(spark, docs, "unused").collect(), stage(spark, docs, "unused").schema)
        seen[name] = docs.collect()
        assert name == "tokens" or docs.columns == columns
    assert sorted(r.doc_id for r in seen["language"]) == [1, 2, 5, 6] and all(r.lang for r in seen["language"])
    assert {r.doc_id: r.text for r in seen["repeated_lines"]}[6] == "six has something else"
    assert sorted(r.doc_id for r in seen["near_copies"]) == [1, 5, 6]
    texts = {r.doc_id: r.text for r in seen["source_mix"]}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in seen["tokens"])
    assert len(seen["tokens"]) == len(seen["source_mix"]) > 0


def test_documents_without_any_label_stay(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "\n東", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(language(spark, docs, "unused").collect()) == [rows[0], rows[3]]
