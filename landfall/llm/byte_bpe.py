"""Byte-level BPE token ids of whole texts, and the texts of token ids.

A text is split into pieces (words with the space before them, numbers, runs of
symbols or blanks), and each piece is encoded on its own. Pieces repeat, so a worker
remembers their ids. New pieces of about the same length form the rows of a padded
matrix: in every round each row merges its leftmost pair of least rank, and rows
without a pair leave the matrix. The rank of a pair comes from a hash table of all
pairs that make up a token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landfall.llm.common import slices, text_bytes

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int32(np.iinfo(np.int32).max)  # the rank of a pair that makes no token
LONGEST_ROW = 512  # bytes; longer pieces are merged one by one, from a heap
CELLS = 1 << 18  # cells of one matrix
PORTION = 1 << 20  # characters split at once
MAX_REMEMBERED = 1_000_000  # ids that a worker remembers before it starts afresh


def read_ranks(path: str | None = None) -> bytes:
    """The rank file, to be sent to the tasks; by default the English byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class PairRanks:
    """Hash table from a pair of token ids to the id of the token that they make."""

    def __init__(self, left: np.ndarray, right: np.ndarray, made: np.ndarray) -> None:
        self.bits = max(4, int(len(left) * 12).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.made = np.full(1 << self.bits, NONE, np.int32)
        keys = left.astype(np.int64) << 32 | right
        slot, self.tries = self.slots(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slot] < 0)
            _, first = np.unique(slot[free], return_index=True)  # one key for each free slot
            placed = free[first]
            self.keys[slot[placed]], self.made[slot[placed]] = keys[placed], made[placed]
            keys, made, slot = (np.delete(x, placed) for x in (keys, made, slot))
            slot = slot + 1 & (1 << self.bits) - 1
            self.tries += 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ keys >> 29).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id made by each pair, ``NONE`` without one; ids below 0 are padding."""
        keys = left.astype(np.int64) << 32 | right
        slot = self.slots(keys)
        found = np.full(keys.shape, NONE, np.int32)
        for _ in range(self.tries):
            found = np.where(self.keys[slot] == keys, self.made[slot], found)
            slot = slot + 1 & (1 << self.bits) - 1
        return np.where((left < 0) | (right < 0), NONE, found)


class Joiner:
    """Joins byte strings that are named by their number."""

    def __init__(self, parts: list[bytes]) -> None:
        self.size = np.fromiter(map(len, parts), np.int64, len(parts))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        size = self.size[numbers]
        place = np.repeat(self.start[numbers] - np.cumsum(size) + size, size)
        return self.data[place + np.arange(len(place))].tobytes()


def tokens_of(ranks: bytes) -> dict[bytes, int]:
    """The bytes and the id of every token of a rank file."""
    return {base64.b64decode(token): int(n) for token, n in (line.split() for line in ranks.splitlines() if line)}


@lru_cache(maxsize=1)
def decoder(ranks: bytes) -> Joiner:
    """Gives the bytes of token ids; one for each Python worker."""
    token = {n: t for t, n in tokens_of(ranks).items()}
    return Joiner([token.get(n, b"") for n in range(max(token) + 1)])


class ByteBpe:
    """Encodes texts by one rank file."""

    def __init__(self, ranks: bytes) -> None:
        self.rank = tokens_of(ranks)
        pairs = [
            (self.rank[token[:i]], self.rank[token[i:]], n)
            for token, n in self.rank.items()
            for i in range(1, len(token))
            if token[:i] in self.rank and token[i:] in self.rank
        ]
        self.pairs = PairRanks(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(PATTERN)
        self.blank = regex.compile(r"(?<=\S)\s")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.size = np.empty(0, np.int64)
        self.start = np.empty(0, np.int64)

    def portions(self, text: str) -> Iterator[str]:
        """A text in parts of about ``PORTION`` characters. No piece goes on over a blank
        that follows another character, so it is cut there."""
        at = 0
        while len(text) - at > PORTION and (cut := self.blank.search(text, at + PORTION)):
            yield text[at : cut.start()]
            at = cut.start()
        yield text[at:]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        parts = [(i, part) for i, text in enumerate(texts) for part in self.portions(text)]
        found, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        for a, b in slices([part for _, part in parts], PORTION):
            split = [self.split.findall(part) for _, part in parts[a:b]]
            pieces = [p for own in split for p in own]
            if len(self.ids) > MAX_REMEMBERED:
                self.forget()
            if new := [p for p in dict.fromkeys(pieces) if p not in self.known]:
                self.learn(new)
            at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            size = self.size[at]
            place = np.repeat(self.start[at] - np.cumsum(size) + size, size)
            found.append(self.ids[place + np.arange(len(place))])
            ends = np.cumsum([0, *map(len, split)])
            counts_of = np.diff(np.concatenate([[0], np.cumsum(size)])[ends])
            np.add.at(counts, [i for i, _ in parts[a:b]], counts_of)
        return np.concatenate(found), counts

    def learn(self, new: list[str]) -> None:
        data = [p.encode() for p in new]
        ids: list = [self.rank.get(p) for p in data]  # a piece that is a token stays whole
        rest = [i for i, found in enumerate(ids) if found is None]
        rest.sort(key=lambda i: len(data[i]))
        low = 0
        while low < len(rest):
            width = len(data[rest[low]])
            if width > LONGEST_ROW:
                ids[rest[low]] = self.merged_long(data[rest[low]])
                low += 1
                continue
            high = low + 1
            # a bucket holds lengths up to a quarter above its shortest
            while high < len(rest) and len(data[rest[high]]) <= min(width * 5 // 4, LONGEST_ROW) and (high - low) * width < CELLS:
                high += 1
            for i, row in zip(rest[low:high], self.merged([data[i] for i in rest[low:high]])):
                ids[i] = row
            low = high
        rows = [np.atleast_1d(x) for x in ids]
        size = np.fromiter(map(len, rows), np.int64, len(rows))
        self.known.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.ids = np.concatenate([self.ids, *rows]).astype(np.int32)

    def merged(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces of similar length, all merged together."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(size.max())
        padded = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < size[:, None], self.of_byte[padded], -1)
        made = self.pairs(ids[:, :-1], ids[:, 1:])
        done: list = [None] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            at = made.argmin(1) if made.shape[1] else np.zeros(len(row), np.int64)
            best = made[np.arange(len(row)), at] if made.shape[1] else np.full(len(row), NONE)
            over = best == NONE
            for i in np.flatnonzero(over):
                done[row[i]] = ids[i][ids[i] >= 0]
            row, ids, made, at, best = (x[~over] for x in (row, ids, made, at, best))
            if not len(row):
                break
            # the merged pair becomes one cell, and what follows it moves up
            column = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, column + (column > at[:, None]), 1)
            made = np.take_along_axis(made, column[:-1] + (column[:-1] > at[:, None]), 1)
            every = np.arange(len(row))
            ids[every, at] = best
            for pair in (at - 1, at):
                real = (pair >= 0) & (pair < made.shape[1])
                i, k = every[real], pair[real]
                made[i, k] = self.pairs(ids[i, k], ids[i, k + 1])
        return done

    def merged_long(self, piece: bytes) -> np.ndarray:
        """The ids of one long piece, by the same merges in the same order."""
        rank, n = self.rank, len(piece)
        end = list(range(1, n + 1))  # end[i]: where the part that starts at i ends; 0 if none starts there
        before = list(range(-1, n))
        open_pairs = [(r, i, i + 2) for i in range(n - 1) if (r := rank.get(piece[i : i + 2])) is not None]
        heapify(open_pairs)
        while open_pairs:
            _, i, stop = heappop(open_pairs)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has merged otherwise
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := rank.get(piece[i : end[stop]])) is not None:
                    heappush(open_pairs, (r, i, end[stop]))
            if i and (r := rank.get(piece[before[i] : stop])) is not None:
                heappush(open_pairs, (r, before[i], stop))
        return np.array([rank[piece[i : end[i]]] for i in range(n) if end[i]], np.int32)


@lru_cache(maxsize=1)
def bpe_for(ranks: bytes) -> ByteBpe:
    """One memory for each Python worker, kept from task to task."""
    return ByteBpe(ranks)


def encode_texts(docs: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """One row per document: doc_id and ``tokens``, the ids of its whole text.

    Special tokens' names in a text are ordinary text. Null and empty texts have no
    tokens; repeated rows give repeated rows; other columns are not read.
    """
    ranks = ranks or read_ranks()
    schema = T.StructType([docs.schema["doc_id"], T.StructField("tokens", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = bpe_for(ranks)
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for a, b in slices(texts):
                ids, counts = bpe.encode([t.decode("utf-8", "replace") for t in texts[a:b]])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), tokens], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_tokens(tokens: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``tokens`` (rows with an array of ids of that name) with a column ``decoded``,
    the bytes that the ids stand for. Null and empty arrays give empty bytes; an id that
    the vocabulary lacks fails the job."""
    ranks = ranks or read_ranks()
    at = tokens.columns.index("tokens")
    schema = T.StructType([*tokens.schema, T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_as_text = decoder(ranks)
        for batch in batches:
            ids = batch.column(at)
            values, offsets = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            rows = zip(offsets[:-1].tolist(), offsets[1:].tolist())
            decoded = pa.array([tokens_as_text.join(values[a:b]) for a, b in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=schema.names)

    return tokens.mapInArrow(run, schema)
