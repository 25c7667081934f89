"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram is bound from the
vectors of its letters, each permuted (rotated) by its place, and a text's
profile bundles (adds) its trigram vectors.  The prototype of a language
bundles the profiles of its training texts.  A text gets the language whose
prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.shared import in_small_batches

DIMENSIONS = 512
#: The space between words, a-z, and places that all other letters share by code point.
SYMBOLS = 48
UNKNOWN = "und"


#: Trigram vectors that are bound at once.
TRIGRAMS_AT_ONCE = 4096


@lru_cache(maxsize=1)
def letter_vectors(seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 for each symbol; the same in every process."""
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))


def bundled(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sum of the vectors of trigrams: each binds its letters' vectors, permuted by their place."""
    letters, total = letter_vectors(), np.zeros(DIMENSIONS, np.float32)
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    for at in range(0, len(codes), TRIGRAMS_AT_ONCE):
        now = codes[at : at + TRIGRAMS_AT_ONCE]
        bound = first[now // SYMBOLS**2] * second[now // SYMBOLS % SYMBOLS] * letters[now % SYMBOLS]
        total += weights[at : at + TRIGRAMS_AT_ONCE] @ bound.astype(np.float32)
    return total


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of each code point below 0x110000: 0 for all that is not a letter."""
    table = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    table[letters] = 27 + letters % (SYMBOLS - 27)
    for place, letter in enumerate("abcdefghijklmnopqrstuvwxyz", 1):
        table[ord(letter)] = table[ord(letter.upper())] = place
    return table


def profile(text: str) -> np.ndarray | None:
    """Bundled trigram vectors of the whole text, or None if it has no letter.

    Trigrams are weighted by the square root of their count, so that a line
    repeated many times does not outweigh the rest of a text.
    """
    symbols = symbol_table()[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.int64)
    symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))]  # runs of other characters are one space
    if len(symbols) < 3:
        return None
    codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    found, counts = np.unique(codes, return_counts=True)
    return bundled(found, np.sqrt(counts, dtype=np.float32))


def learn_prototypes(labelled: DataFrame, texts_per_language: int = 4000) -> dict[str, np.ndarray]:
    """Prototype of each non-null ``lang`` from rows with ``text`` and ``lang``.

    At most about ``texts_per_language`` texts of a language are used, chosen
    by a hash of the text; each counts the same however long it is and however
    many rows hold it.
    """
    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("key"))
    share = {r["lang"]: texts_per_language / r["count"] for r in known.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not share:
        return {}
    part = F.create_map(*(F.lit(x) for pair in share.items() for x in pair))[F.col("lang")]
    chosen = known.filter(F.pmod("key", F.lit(1 << 20)) < part * (1 << 20)).dropDuplicates(["lang", "key"])

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                if (vector := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + vector / max(np.linalg.norm(vector), 1e-9)
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "total": [x.astype(float).tolist() for x in sums.values()]})

    prototypes: dict[str, np.ndarray] = {}
    # One short row per task and language reaches this process.
    for row in chosen.mapInArrow(bundle, "lang string, total array<double>").collect():
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.array(row["total"])
    return {lang: total / max(np.linalg.norm(total), 1e-9) for lang, total in sorted(prototypes.items())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of these names.

    What all languages share is taken out of the prototypes first, so that
    the cosine measures only what tells them apart.  ``score`` is the softmax
    weight of the best cosine, between 0 and 1.  A text that is null or has
    no letter is ``und`` with score 0, as is every text when no language was
    learned.  Equal cosines go to the language that sorts first.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)
    if len(names) > 1:
        matrix = matrix - matrix.mean(axis=0)
        matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    carried = in_small_batches(docs).select(*kept)

    def run(batches):
        for batch in batches:
            labels, scores = [], []
            for text in batch.column("text").to_pylist():
                vector = profile(text) if text and names else None
                if vector is None:
                    labels.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                best = int(cosines.argmax())
                labels.append(names[best])
                scores.append(float(1 / np.exp(10 * (cosines - cosines[best])).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(labels, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    added = F.struct(F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    return carried.mapInArrow(run, carried.select("*", added.alias("__added")).select(*kept, "__added.*").schema)
