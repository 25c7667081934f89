"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into overlapping chunks that are pre-tokenised in parallel.
Where the scans of two neighbouring chunks first agree on a boundary inside
their overlap they agree from there on, because a pre-token depends only on
the text after its start; the chunks are stitched at that boundary and the
pieces encoded separately.  Texts of one chunk are encoded as they are.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.shared import in_small_batches

#: Split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


@lru_cache(maxsize=2)
def load_vocabulary(path: str | None):
    """The encoder of a rank file and the bytes of each id, once per Python process.

    Without a path, the file is looked up in the folder that the environment
    variable ``TOKENIZER_DIR`` names on each machine.
    """
    import tiktoken

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoder = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoder, {rank: token for token, rank in ranks.items()}


def boundaries(text: str) -> np.ndarray:
    """Places in ``text`` where pre-tokens end whatever follows, so that it can be cut there.

    White space is split by what follows it, so no cut is made behind it.
    """
    import regex

    ends = np.fromiter((m.end() for m in regex.finditer(PATTERN, text) if not text[m.end() - 1].isspace()), np.int32)
    return ends[ends < len(text)]


def encode(docs: DataFrame, vocabulary: str | None = None, chunk: int = 1 << 16, overlap: int = 1 << 11) -> DataFrame:
    """Token ids of each text: ``doc_id``, ``n_tokens`` and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the
    form in which training shards store them.  ``chunk`` and ``overlap`` are
    code points; they change how the work is cut, never the ids.  A null
    text is encoded as an empty one: no tokens.  Repeated rows are encoded
    each; an empty table gives an empty result.  Other columns are ignored.
    """
    texts = in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    whole, long = texts.filter(size <= chunk + overlap), texts.filter(size > chunk + overlap)

    starts = F.sequence(F.lit(0), F.ceil((size - overlap) / chunk).cast("int") - 1)
    chunks = long.distinct().select(
        "doc_id",
        F.xxhash64("text").alias("content"),
        F.posexplode(F.transform(starts, lambda i: F.substring("text", i * chunk + 1, F.lit(chunk + overlap)))).alias("n", "text"),
    )
    key = ["doc_id", "content", "n"]
    scans = chunks.mapInArrow(
        lambda batches: _scan(batches, chunk, overlap), "doc_id long, content long, n int, head array<int>, tail array<int>"
    )
    order = Window.partitionBy("doc_id", "content").orderBy("n")
    start = F.when(F.col("n") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    cuts = (
        scans.select(*key, start.alias("start"))
        .withColumn("end", chunk + F.lead("start").over(order))
        .withColumn("stitched", F.min(F.col("start").isNotNull()).over(Window.partitionBy("doc_id", "content")))
    )
    # A text whose chunks agree nowhere in an overlap (one endless word) is encoded in one piece.
    endless = cuts.filter(~F.col("stitched") & (F.col("n") == 0)).select("doc_id", "content")
    pieces = (
        chunks.withColumnRenamed("doc_id", "id").withColumnRenamed("content", "c").withColumnRenamed("n", "k")
        .join(cuts.filter("stitched"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("c") == F.col("content")) & (F.col("k") == F.col("n")))
        .select(*key, F.expr("substring(text, start + 1, coalesce(end, char_length(text)) - start)").alias("text"))
    )
    joined = _encoded(pieces, vocabulary).groupBy("doc_id", "content").agg(
        F.sum("n_tokens").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("n", "tokens"))).alias("parts")
    )
    stitched = joined.select(
        "doc_id", "content", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["tokens"])).alias("tokens"),
    )
    # Repeated long rows were encoded once; each gets the result.
    rows = long.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("c"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("c") == F.col("content"))
    stitched = rows.join(stitched, same).select("doc_id", "n_tokens", "tokens")
    alone = long.withColumnRenamed("doc_id", "id").withColumn("c", F.xxhash64("text")).join(endless, same, "left_semi")
    rest = whole.union(alone.select("id", "text")).select("doc_id", F.lit(0).cast("long").alias("content"), F.lit(0).alias("n"), "text")
    return _encoded(rest, vocabulary).select("doc_id", "n_tokens", "tokens").union(stitched)


def decode(tokens: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The bytes of each row's ``tokens``: ``doc_id``, ``n_tokens``, ``tokens`` and ``decoded``.

    The bytes of the ids are concatenated, so a text is restored even where
    a character was cut between two tokens.  Null tokens decode to nothing.
    """

    def run(batches):
        table = load_vocabulary(vocabulary)[1].__getitem__
        for batch in batches:
            packed = batch.column("tokens").to_pylist()
            decoded = [b"".join(map(table, np.frombuffer(x or b"", "<u4").tolist())) for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    return in_small_batches(tokens).select("doc_id", "n_tokens", "tokens").mapInArrow(
        run, "doc_id long, n_tokens long, tokens binary, decoded binary"
    )


def _scan(batches, chunk: int, overlap: int):
    """Pre-token boundaries in the overlaps at both ends of each chunk, counted from where the overlap starts."""
    for batch in batches:
        found = [boundaries(text) for text in batch.column("text").to_pylist()]
        heads = pa.array([x[x < overlap] for x in found], pa.list_(pa.int32()))
        tails = pa.array([x[x >= chunk] - chunk for x in found], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("content"), batch.column("n"), heads, tails],
            ["doc_id", "content", "n", "head", "tail"],
        )


def _encoded(texts: DataFrame, vocabulary: str | None) -> DataFrame:
    """Encode ``text``: the other columns, ``n_tokens`` and ``tokens``."""

    def run(batches):
        encoder = load_vocabulary(vocabulary)[0]
        for batch in batches:
            packed = [
                np.array(encoder.encode_ordinary(text), "<u4").tobytes()
                for text in batch.column("text").to_pylist()
            ]
            counts = pa.array([len(x) // 4 for x in packed], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), batch.column("n"), counts, pa.array(packed, pa.binary())],
                ["doc_id", "content", "n", "n_tokens", "tokens"],
            )

    return texts.select("doc_id", "content", "n", "text").mapInArrow(
        run, "doc_id long, content long, n int, n_tokens long, tokens binary"
    )
