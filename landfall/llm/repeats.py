"""Passages that repeat across documents, found with enhanced suffix arrays.

1. Every string of ``length`` bytes belongs to the shard named by the least hash of
   its 8-byte pieces. Equal strings so meet in one shard, and neighbouring strings
   mostly share one, so they travel together as one segment.
2. A task settles equal segments at once: only the first document (by doc_id) of
   each goes on, which keeps passages that many documents share from piling up.
3. All strings of a shard hold the same piece, so two segments can only share one if
   they agree on half of its other bytes, before or after that piece. Segments that agree
   with no other document's on either side are done.
4. The remaining segments of a shard get a suffix array with the common prefixes of
   neighbours. A stack scan over them gives the tree of prefix intervals. An interval
   whose occurrences follow different bytes is a maximal repeat, and each of its
   occurrences outside the first document is marked.

The shards are worked off in rounds, so that the segments, which are several times
the text, never lie on disk all at once.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import long, saved, slices, text_bytes

LENGTH = 50  # bytes
PIECE = 8  # bytes in a hashed piece
ROUNDS = 4
SUFFIXES = 60_000  # suffixes sorted at once, whole shards apart

PORTION = (1 << 24) - 64  # bytes of a text that are cut at once; places in it fit into 24 bits

SEGMENTS = "shard long, doc long, version int, start int, size int, segment binary, piece int"
SPANS = "doc long, version int, start int, end int"


def slide(values: np.ndarray, width: int) -> np.ndarray:
    """Least value in each window of ``width`` values."""
    held = 1
    while held < width:
        step = min(held, width - held)
        values = np.minimum(values[:-step], values[step:])
        held += step
    return values


def segments(text: bytes, length: int) -> np.ndarray:
    """Rows shard, start, end and place of the least piece, with a column per segment: all
    strings of ``length`` bytes that start in a run with one least piece."""
    parts = []
    for low in range(0, len(text) - length + 1, PORTION):
        part = cut_portion(text[low : low + PORTION + length - 1], length)
        part[1:3] += low
        parts.append(part)
    return np.concatenate(parts, 1)


def cut_portion(text: bytes, length: int) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        data = data[:-step] | data[step:] << np.uint64(8 * step)
    mixed = (data ^ data >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    # the place in the low bits keeps equal pieces apart, which bounds a segment's length
    place = np.arange(len(mixed), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    least = slide(mixed >> np.uint64(24) << np.uint64(24) | place, length - PIECE + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(first[1:], len(least)) - 1
    place = (least[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
    return np.stack([(least[first] >> np.uint64(24)).astype(np.int64), first, last + length, place - first])


def settled(segment: pa.Array, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number of each row's segment, the first document of each segment, and the
    distinct segments."""
    coded = segment.dictionary_encode()
    code = coded.indices.to_numpy()
    first = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(first, code, doc)
    return code, first, coded.dictionary


def cut(docs: DataFrame, length: int, part: int, parts: int) -> DataFrame:
    """The segments of one round. Rows without a segment are spans already settled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, versions = text_bytes(batch.column(2)), batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a, b in slices(texts):
                columns: list[list[np.ndarray]] = [[], [], [], [], [], []]
                pieces: list[bytes] = []
                for i in range(a, b):
                    if len(texts[i]) < length:
                        continue
                    found = segments(texts[i], length)
                    shard, start, end, piece = found[:, found[0] % parts == part]
                    pieces += [texts[i][x:y] for x, y in zip(start.tolist(), end.tolist())]
                    many = np.ones(len(shard), np.int64)
                    for column, values in zip(columns, (shard, ids[i] * many, versions[i] * many, start, end - start, piece)):
                        column.append(values)
                if not pieces:
                    continue
                shard, doc, version, start, size, piece = map(np.concatenate, columns)
                segment = pa.array(pieces, pa.binary())
                code, first, _ = settled(segment, doc)
                done = doc > first[code]
                shard = np.where(done, doc * 31 + start, shard)  # settled spans can go anywhere
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard),
                        pa.array(doc),
                        *(pa.array(x.astype(np.int32)) for x in (version, start, size)),
                        pc.if_else(pa.array(done), pa.scalar(None, pa.binary()), segment),
                        pa.array(piece.astype(np.int32)),
                    ],
                    names=["shard", "doc", "version", "start", "size", "segment", "piece"],
                )

    return docs.mapInArrow(run, SEGMENTS)


def prefix_intervals(common: list[int], least: int) -> list[tuple[int, int, int]]:
    """The tree of common-prefix intervals of a suffix array as (length, first, end).

    ``common[i]`` is the length of the common prefix of suffixes i and i + 1; only
    intervals of ``least`` bytes or more count.
    """
    found, stack = [], []
    for i, size in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > size:
            deep, first = stack.pop()
            found.append((deep, first, i + 1))
        if size >= least and (not stack or stack[-1][0] < size):
            stack.append((size, first))
    return found


def maximal_repeats(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal repeats of ``length`` bytes or more (eight at least) in ``texts``.

    Returns the text and the place of each suffix, in suffix-array order, and a row
    (length, first, end) for each repeat: its occurrences are the suffixes from first
    up to end.
    """
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    widest = int(size.max(initial=0))
    data = np.frombuffer(b"".join([t + bytes(widest) for t in texts]), np.uint8)
    n = np.maximum(size - length + 1, 0)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    if not len(text):
        return text, place, np.empty((0, 3), np.int64)
    at = place + (np.cumsum(size + widest) - size - widest)[text]
    suffix = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, widest)[at])
    # eight bytes decide nearly every comparison, so they are sorted first, as numbers
    head = suffix[:, :8].copy().view(">u8").ravel().astype(np.uint64)
    order = np.argsort(head, kind="stable")
    same = head[order][1:] == head[order][:-1]
    tied = np.flatnonzero(np.concatenate([[False], same]) | np.concatenate([same, [False]]))
    group = np.cumsum(np.concatenate([[True], ~same]))[tied]
    rest = suffix.view(f"S{widest}").ravel()[order[tied]]
    tail = np.argsort(rest, kind="stable")
    order[tied] = order[tied][tail[np.argsort(group[tail], kind="stable")]]
    text, place, at = text[order], place[order], at[order]
    near = np.flatnonzero(same)  # other neighbours share less than eight bytes
    differ = suffix[order[near + 1]] != suffix[order[near]]
    left = size[text] - place
    common = np.zeros(max(0, len(at) - 1), np.int64)
    common[near] = np.where(differ.any(1), differ.argmax(1), widest)
    common = np.minimum(common, np.minimum(left[1:], left[:-1]))
    found = np.array(prefix_intervals(common.tolist(), length), np.int64).reshape(-1, 3)
    # where all occurrences follow the same byte, the repeat is part of a longer one
    before = np.where(place > 0, data[at - 1].astype(np.int64), -1 - np.arange(len(at)))
    turns = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])])
    return text, place, found[turns[found[:, 2] - 1] > turns[found[:, 1]]]


def compare(texts: list[bytes], first: np.ndarray, length: int) -> np.ndarray:
    """Rows (text, start, end) of the runs in each text that an earlier document has too."""
    size = np.fromiter(map(len, texts), np.int64, len(texts))
    base = np.cumsum(size + 1) - size - 1
    text, place, found = maximal_repeats(texts, length)
    if not len(found):
        return np.empty((0, 3), np.int64)
    deep, low, high = found.T
    doc = np.append(first[text], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(doc, found[:, 1:].ravel())[::2]
    n = high - low
    which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    later = doc[which] > np.repeat(least, n)
    at, deep = (base[text] + place)[which[later]], np.repeat(deep, n)[later]
    cells = int(size.sum()) + len(texts) + 1
    edge = np.bincount(at, minlength=cells) - np.bincount(at + deep, minlength=cells)
    turns = np.diff(np.concatenate([[0], np.cumsum(edge) > 0, [0]]).astype(np.int8))
    start, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    text = np.searchsorted(base, start, "right") - 1
    return np.stack([text, start - base[text], end - base[text]], 1)


def may_share(texts: list[bytes], piece: np.ndarray, shard: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """Which segments could share a string of ``length`` bytes with another document's in their shard."""
    half = (length - PIECE + 1) // 2
    places = piece.tolist()
    before = [t[max(0, p - half) : p] for t, p in zip(texts, places)]
    after = [t[p + PIECE : p + PIECE + half] for t, p in zip(texts, places)]
    found = np.zeros(len(texts), bool)
    for side in (before, after):
        coded = pa.array(side, pa.binary()).dictionary_encode()
        whole = np.fromiter(map(len, side), np.int64, len(side)) == half
        order = np.lexsort((coded.indices.to_numpy(), shard))
        code, group, doc = coded.indices.to_numpy()[order], shard[order], first[order]
        starts = np.flatnonzero(np.concatenate([[True], (code[1:] != code[:-1]) | (group[1:] != group[:-1])]))
        many = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
        found[order] |= np.repeat(many, np.diff(np.append(starts, len(order)))) & whole[order]
    return found


def spans_of(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated spans in whole shards of segments."""
    done = rows.column(5).is_null().to_numpy()
    open_rows = rows.filter(pa.array(~done)).combine_chunks()
    shard, doc, version, start, size = (open_rows.column(i).to_numpy() for i in range(5))
    piece = open_rows.column(6).to_numpy()
    parts = [[rows.column(i).to_numpy()[done] for i in (1, 2, 3)] + [(rows.column(3).to_numpy() + rows.column(4).to_numpy())[done]]]
    if len(shard):
        segment = open_rows.column(5)
        code, first, distinct = settled(segment.chunk(0) if isinstance(segment, pa.ChunkedArray) else segment, doc)
        later = doc > first[code]
        parts.append([doc[later], version[later], start[later], (start + size)[later]])
        of = np.empty(len(first), np.int64)
        of[code] = shard
        place = np.empty(len(first), np.int64)
        place[code] = piece
        own, many = np.unique(of, return_counts=True)
        mixed = np.flatnonzero(many[np.searchsorted(own, of)] > 1)
        mixed = mixed[np.argsort(of[mixed], kind="stable")]
        found = []
        texts = distinct.take(pa.array(mixed)).to_pylist()
        if texts:
            likely = np.flatnonzero(may_share(texts, place[mixed], of[mixed], first[mixed], length))
            mixed, texts = mixed[likely], [texts[i] for i in likely.tolist()]
        bounds = np.flatnonzero(np.concatenate([[True], of[mixed][1:] != of[mixed][:-1], [True]])) if len(mixed) else []
        suffixes = np.concatenate([[0], np.cumsum([len(t) - length + 1 for t in texts])])
        low = 0
        for here, after in zip(bounds[1:], [*bounds[2:], None]):
            if after is None or suffixes[after] - suffixes[low] > SUFFIXES:
                own = compare(texts[low:here], first[mixed[low:here]], length)
                found.append(np.column_stack([mixed[low + own[:, 0]], own[:, 1:]]))
                low = here
        if found:
            # what holds for a segment holds wherever its first document has it
            number, a, b = np.concatenate(found).T
            order = np.argsort(number, kind="stable")
            number, a, b = number[order], a[order], b[order]
            rest = np.flatnonzero(~later)
            low, high = np.searchsorted(number, code[rest]), np.searchsorted(number, code[rest], "right")
            n = high - low
            row = np.repeat(rest, n)
            which = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            parts.append([doc[row], version[row], start[row] + a[which], start[row] + b[which]])
    doc, version, start, end = (np.concatenate(x) for x in zip(*parts))
    return pa.RecordBatch.from_arrays(
        [pa.array(doc.astype(np.int64)), *(pa.array(x.astype(np.int32)) for x in (version, start, end))],
        names=["doc", "version", "start", "end"],
    )


def repeated_spans(docs: DataFrame, length: int, part: int, parts: int) -> DataFrame:
    """Spans of (doc, version, text) rows that an earlier document has too, for one round."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            shard = held.column(0).to_numpy()
            end = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last shard may go on
            if end:
                yield spans_of(held.slice(0, end), length)
                held = held.slice(end)
        if held is not None and held.num_rows:
            yield spans_of(held, length)

    return cut(docs, length, part, parts).repartition("shard").sortWithinPartitions("shard").mapInArrow(run, SPANS)


def remove_repeats(docs: DataFrame, length: int = LENGTH, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans and kept.

    ``spans`` are the runs of bytes (start, end) that lie in a string of ``length``
    bytes which also starts in a document with a smaller doc_id; ``kept`` is the rest,
    as bytes. All strings are judged on the texts as given. Null texts are empty.
    Documents without a doc_id have no order: they lose nothing and cost others
    nothing. Documents that share a doc_id do not affect each other.
    """
    version = F.hash("text")  # tells texts that share a doc_id apart
    named = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc"), version.alias("version"), F.col("text").cast("binary").alias("text")
    )
    found = []
    for part in range(rounds):
        found.append(saved(repeated_spans(named, length, part, rounds), f"repeats_{part}"))
        # Spark deletes a finished round's shuffle files once the driver has collected their garbage
        gc.collect()
        docs.sparkSession.sparkContext._jvm.System.gc()
    spans = reduce(DataFrame.unionByName, found).groupBy("doc", "version")
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    text = docs.select("doc_id", version.alias("version"), F.col("text").cast("binary").alias("text"))
    joined = text.join(
        spans.withColumnRenamed("version", "of"), (F.col("doc_id") == F.col("doc")) & (F.col("version") == F.col("of")), "left"
    ).select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends"))
    span = T.StructType([long("start"), long("end")])
    schema = T.StructType(
        [docs.schema["doc_id"], long("n_bytes"), T.StructField("spans", T.ArrayType(span)), T.StructField("kept", T.BinaryType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            merged, kept = [], []
            for text, starts, ends in zip(texts, batch.column(2), batch.column(3)):
                own, rest, at = [], [], 0
                for a, b in sorted(zip(starts.as_py() or (), ends.as_py() or ())):
                    if own and a <= own[-1]["end"]:
                        own[-1]["end"] = max(b, own[-1]["end"])
                    else:
                        own.append({"start": a, "end": b})
                for x in own:
                    rest.append(text[at : x["start"]])
                    at = x["end"]
                merged.append(own)
                kept.append(b"".join([*rest, text[at:]]))
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(merged, spans_type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema)
