"""Remove byte strings that occur earlier in the corpus, with a Burrows-Wheeler index.

Equal strings of ``length`` bytes have the same smallest hash of ``ANCHOR``
bytes inside them, their anchor.  Texts are cut into the segments whose
strings share an anchor, so that each anchor can be handled by itself.  Exact
copies of a segment collapse to the earliest; where different segments share
an anchor, an index over them finds the strings that they have in common.

The index is searched breadth first: starting from all suffixes, intervals
are extended backwards byte by byte on the Burrows-Wheeler transform.  Each
step yields the boundaries between suffixes whose common prefix is one byte
longer, and the search stops at ``length``: suffixes that no boundary
separates by then begin with the same string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.llm.hashing import SpanHashes, blocks, mixed
from storepulse.llm.shared import in_small_batches, settle

ANCHOR = 32
#: An anchor with more different segments is common text: its segments are cut into single strings, compared by hash.
CROWDED = 2000
INDEX_BYTES = 1 << 19
STRINGS = pa.schema([("anchor", pa.int64()), ("half", pa.int64()), ("id", pa.int64()), ("start", pa.int32()), ("piece", pa.binary())])


def segments(offsets: np.ndarray, data: np.ndarray, length: int, anchor: int):
    """Cut texts that lie at ``offsets`` into runs of string starts with the same anchor.

    Returns for each run its text, first byte, end and anchor hash, whether
    the anchor occurs in it more than once, and the hashes of spans of
    ``data``.
    """
    count = len(data) - length + 1
    spans = SpanHashes(data)
    empty = np.zeros(0, np.int64)
    if count <= 0:
        return empty, empty, empty, empty.astype(np.uint64), empty.astype(bool), spans
    at = np.arange(len(data) - anchor + 1)
    least = hashes = mixed(spans(at, at + anchor))
    width = 1
    while width < length - anchor + 1:
        step = min(width, length - anchor + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = text[:count] == text[length - 1 :]
    change = np.ones(count, bool)
    change[1:] = (least[1:] != least[:-1]) | (text[1:count] != text[: count - 1]) | ~whole[:-1]
    edges = np.append(np.flatnonzero(change | ~whole), count)
    starts, ends = edges[:-1], edges[1:]
    full = whole[starts]
    starts, ends = starts[full], ends[full]
    sizes = ends - starts + length - anchor
    first = np.cumsum(sizes) - sizes
    equal = hashes[np.arange(sizes.sum()) + np.repeat(starts - first, sizes)] == np.repeat(least[starts], sizes)
    inner = np.add.reduceat(equal, first, dtype=np.int64) > 1 if len(first) else first.astype(bool)
    return text[starts], starts, ends + length - 1, least[starts], inner, spans


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of the cyclic ``symbols``, sorted by at least their first ``depth`` symbols."""
    size, rank, known = len(symbols), symbols.astype(np.int64), 1
    bits = max(9, int(size).bit_length())
    while True:
        key = (rank << bits) | np.roll(rank, -known)
        if 3 * bits <= 63:
            packed = np.sort((key << bits) | np.arange(size))
            order, key = packed & ((1 << bits) - 1), packed >> bits
        else:
            order = np.argsort(key, kind="stable")
            key = key[order]
        known *= 2
        if known >= depth:
            return order
        rank = np.empty(size, np.int64)
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))


def common_prefix_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in sorted order, and the number of the group with a common prefix of ``length`` each is in."""
    size = len(symbols)
    order = suffix_order(symbols, length + 1)
    before = symbols[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    back = np.empty(size, np.int64)  # row of the suffix that is one symbol longer
    back[by_symbol] = np.arange(size)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(size, size), np.full(size, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]

    boundary = np.zeros(size + 1, bool)
    boundary[[0, size]] = True
    low, high = np.array([0]), np.array([size - 1])
    for _ in range(length):
        widths = high - low + 1
        first = np.repeat(low, widths)
        rows = first + np.arange(widths.sum()) - np.repeat(np.cumsum(widths) - widths, widths)
        # The first and last row with a symbol bound the interval of the string extended by it.
        low, high = np.sort(back[rows[previous[rows] < first]]), np.sort(back[rows[following[rows] > np.repeat(high, widths)]])
        new = ~boundary[high + 1]
        low, high = low[new], high[new]
        if not len(low):
            break
        boundary[high + 1] = True
    return order, np.cumsum(boundary[:-1])


def later_strings(parts: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes covered by strings that start earlier in another place: document, start and end of each run.

    ``parts`` are segments: document, place of the first byte in it, bytes.
    """
    sizes = np.array([len(x[2]) + 1 for x in parts])
    begin = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(x[2] for x in parts) + b"\0", np.uint8).astype(np.uint16) + 1
    symbols[begin + sizes - 1] = 0
    order, group = common_prefix_groups(symbols, length)
    part = np.repeat(np.arange(len(parts)), sizes)[order]
    inside = order - begin[part]
    shared = np.bincount(group)[group] > 1
    use = shared & (inside + length < sizes[part])
    part, inside, group = part[use], inside[use], group[use]
    docs = np.array([x[0] for x in parts], np.int64)[part]
    places = np.array([x[1] for x in parts], np.int64)[part] + inside
    by = np.lexsort((places, docs, group))
    docs, places, group = docs[by], places[by], group[by]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.zeros(0, np.int64)
    top = np.repeat(first, np.diff(np.append(first, len(group))))
    late = (docs != docs[top]) | (places != places[top])
    docs, places = docs[late], places[late]
    by = np.lexsort((places, docs))
    docs, places = docs[by], places[by]
    new = np.append(True, (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1))[: len(docs)]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(docs)) - 1 if len(docs) else starts
    return docs[starts], places[starts], places[ends] + length


def single_strings(parts: list[tuple[int, int, bytes]], length: int) -> pa.RecordBatch:
    """All strings of segments: the hashes of each and of its first half, its document and its place."""
    sizes = np.array([len(x[2]) for x in parts])
    counts = sizes - length + 1
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = inside + np.repeat(np.cumsum(sizes) - sizes, counts)
    spans = SpanHashes(np.frombuffer(b"".join(x[2] for x in parts), np.uint8))
    ids, starts = (np.repeat(np.array([x[i] for x in parts], np.int64), counts) for i in (0, 1))
    hashes = (mixed(spans(at, at + size)).view(np.int64) for size in (length, length // 2))
    return pa.RecordBatch.from_arrays([*map(pa.array, hashes), pa.array(ids), pa.array((starts + inside).astype(np.int32)), pa.nulls(len(at), pa.binary())], schema=STRINGS)


def later_single(rows: pa.RecordBatch, first: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents and places of the sorted single strings in ``rows`` that are not the first of their kind.

    ``first`` is the first string of the last kind in the rows before, which
    is all that has to be kept of them; that of these rows is returned too.
    """
    values = np.stack([rows.column(i).to_numpy().astype(np.int64) for i in range(4)])
    if first is not None:
        values = np.hstack([first, values])
    new = np.append(True, (values[:2, 1:] != values[:2, :-1]).any(axis=0))
    top = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    late = (values[2:] != values[2:, top]).any(axis=0)
    return values[2, late], values[3, late], values[:, top[-1:]]


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier is in a document with a smaller ``doc_id`` or nearer to the start
    of the same one; strings do not cross documents and are judged on the
    input.  Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept``, the remaining bytes (UTF-8, but a
    cut can fall inside a character).

    A null text is empty.  Rows without ``doc_id`` take no part and stay
    whole.  Rows that share a ``doc_id`` are copies of one document.  An
    empty table gives an empty result.  Other columns are ignored.
    """
    texts = in_small_batches(docs).select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = texts.filter("doc_id IS NOT NULL")

    def cut(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, offsets, data in blocks(batch.column("text")):
                text, starts, ends, anchors, inner, spans = segments(offsets, data, length, ANCHOR)
                yield pa.RecordBatch.from_pydict({
                    "anchor": anchors.view(np.int64), "content": mixed(spans(starts, ends), 1).view(np.int64),
                    "id": ids[row + text], "start": (starts - offsets[text]).astype(np.int32), "size": (ends - starts).astype(np.int32), "inner": inner,
                })

    found = known.mapInArrow(cut, "anchor long, content long, id long, start int, size int, inner boolean").repartition("anchor")
    copies = Window.partitionBy("anchor", "content", "size").orderBy("id", "start")
    group = Window.partitionBy("anchor")
    placed = found.withColumns({"first_id": F.first("id").over(copies), "first_start": F.first("start").over(copies)})
    placed = placed.withColumn("copy", (F.col("id") != F.col("first_id")) | (F.col("start") != F.col("first_start")))
    placed = placed.withColumn("different", F.sum((~F.col("copy")).cast("int")).over(group))
    placed = settle(placed.filter("copy OR different > 1 OR inner").select("anchor", "id", "start", "size", "copy", "different"), "repeated-segments")

    wanted = placed.filter("NOT copy").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "size", "different")).alias("parts"))

    def fetch(batches):
        for batch in batches:
            rows, crowded, held = [], [], 0
            for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "parts"))):
                for part in parts:
                    piece, start = text[part["start"] : part["start"] + part["size"]], part["start"]
                    if part["different"] <= CROWDED:
                        rows.append((part["anchor"], None, doc_id, start, piece))
                        continue
                    crowded.append((doc_id, start, piece))
                    held += len(piece)
                    if held >= INDEX_BYTES:
                        yield single_strings(crowded, length)
                        crowded, held = [], 0
            if crowded:
                yield single_strings(crowded, length)
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows) if rows else [[]] * 5, STRINGS.types)], schema=STRINGS)

    pieces = known.join(wanted.hint("shuffle_hash"), F.col("doc_id") == F.col("id")).select("doc_id", "text", "parts")
    pieces = pieces.mapInArrow(fetch, "anchor long, half long, id long, start int, piece binary").repartition("anchor")
    pieces = pieces.sortWithinPartitions("anchor", "half", "id", "start")

    def index(batches):
        waiting, held, last, first = [], 0, None, None
        for batch in batches:
            single = batch.column("half").is_valid()
            if (strings := batch.filter(single)).num_rows:
                ids, starts, first = later_single(strings, first)
                yield pa.RecordBatch.from_pydict({"id": ids, "start": starts.astype(np.int32), "end": (starts + length).astype(np.int32)})
            for anchor, _, *part in zip(*(x.to_pylist() for x in batch.filter(pc.invert(single)).columns)):
                if anchor != last and held >= INDEX_BYTES:
                    yield _spans(waiting, length)
                    waiting, held = [], 0
                waiting.append(part)
                held += len(part[2])
                last = anchor
        if waiting:
            yield _spans(waiting, length)

    spans = pieces.mapInArrow(index, "id long, start int, end int").union(
        placed.filter("copy").select("id", "start", (F.col("start") + F.col("size")).alias("end"))
    )
    spans = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def remove(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                kept, at, runs, removed = [], 0, 0, 0
                end = -1
                for span in found or ():
                    if span["start"] > end:
                        runs += 1
                        kept.append(text[at : span["start"]])
                        end = span["start"]
                    removed += max(0, span["end"] - end)
                    at = end = max(end, span["end"])
                kept.append(text[at:])
                out.append((len(text), removed, runs, b"".join(kept)))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * 4, (*[pa.int64()] * 3, pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = known.join(spans.hint("shuffle_hash"), F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "spans")
    rest = texts.filter("doc_id IS NULL").withColumn("spans", F.lit(None).cast(marked.schema["spans"].dataType))
    return marked.union(rest).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _spans(parts: list, length: int) -> pa.RecordBatch:
    docs, starts, ends = later_strings(parts, length)
    return pa.RecordBatch.from_pydict({"id": docs, "start": starts.astype(np.int32), "end": ends.astype(np.int32)})
