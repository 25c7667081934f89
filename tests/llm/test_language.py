"""Language identification: held-out accuracy on the corpus, and odd texts."""

import numpy as np
from pyspark.sql import functions as F

from storepulse.llm.language import identify_language, learn_prototypes


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").filter("lang IS NOT NULL AND text IS NOT NULL")
    held_out = F.xxhash64("doc_id") % 3 == 0
    found = identify_language(docs.filter(held_out), learn_prototypes(docs.filter(~held_out)))
    right, all_ = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / all_ >= 0.98


def test_odd_texts(spark):
    rows = [("the cat sat on the mat with the hat", "en"), ("der Hund und die Katze sind nicht hier", "de"), ("x", None), (None, "fr")]
    prototypes = learn_prototypes(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(prototypes) == ["de", "en"]
    texts = [None, "", " 12 !? \n", "that hat", "nicht die Katze", "that hat " * 50000, "東", "é"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, prototypes).collect()}
    assert [got[i] for i in range(3)] == [("und", 0.0)] * 3
    assert [got[i][0] for i in (3, 4, 5)] == ["en", "de", "en"]
    assert all(got[i][0] in prototypes and 0 <= got[i][1] <= 1 for i in range(3, 8))
    assert identify_language(docs.limit(0), prototypes).collect() == []
    nothing = learn_prototypes(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}


def test_copies_count_once(spark):
    texts = [f"der Hund {i} und die Katze" + " nicht hier" * i for i in range(8)]
    once = learn_prototypes(spark.createDataFrame([(t, "de") for t in texts], "text string, lang string"), texts_per_language=8)
    for often in texts:
        rows = [(t, "de") for t in texts + [often] * 300]
        copies = learn_prototypes(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=8)
        assert np.allclose(copies["de"], once["de"])
