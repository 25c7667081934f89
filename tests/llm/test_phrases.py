"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter, defaultdict

from storepulse.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least, most=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and n >= least and 100 * n >= 50 * a and phrase in (p[:2], p[1:]) for p, n in f.items()):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


def test_equals_counts_of_all_phrases(spark):
    pick = random.Random(2)
    words = ["a", "b", "of", "The", "the", "Été", "été", "x y", "no", "on", "c", "d'e", "\x01"]
    passages = [" ".join(f"p{k}w{i}" for i in range(9)) for k in range(3)]
    rows = []
    for i in range(150):
        parts = [pick.choice(passages)[pick.choice([0, 0, 5]) :] if pick.random() < 0.2 else pick.choice(words) for _ in range(60)]
        text = "".join(part + pick.choice([" ", " ", " ", " ", "\t ", ", ", ".", "\n", "\r\n", "!?"]) for part in parts)
        rows.append((pick.choice(["en", "en", "fr", None]), text))
    rows += [("en", None), ("en", ""), ("fr", " .. ,\n"), ("es", "lone"), ("de", "la " * 5000), ("de", "ha hi " * 40)]
    table = spark.createDataFrame(rows * 2, "lang string, text string").selectExpr("*", "1 AS n", "'clash' AS head")
    got = phrases.collocations(table, least=10)
    assert set(map(tuple, got.collect())) == expected(rows * 2, 10)
    few = phrases.collocations(table, least=25, most=7)
    assert set(map(tuple, few.collect())) == expected(rows * 2, 25, 7)


def test_paths_join_what_never_branches(spark):
    table = spark.createDataFrame([("en", "one two three four five six")] * 3 + [("en", "one two three four five ten")], "lang string, text string")
    found = phrases.paths(phrases.phrase_counts(table, 1)).collect()
    assert {(" ".join(r.words), r.n, r.n_first, r.n_last) for r in found} == {
        ("one two three four five", 4, 4, 4), ("four five six", 3, 4, 3), ("four five ten", 1, 4, 1),
    }


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
