"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are dealt evenly to groups of bounded size, and each group is packed in
one task: the longest piece first, each into the open bin that it fills best. A
piece that fits nowhere opens the cheapest permitted bin that holds it, under the
least size that makes the whole group cheapest. In the end each bin shrinks to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import long, map_texts, saved
from landfall.llm.tokens import read_vocabulary, tokens_for

GROUP_PIECES = 100_000  # pieces that one task packs


@dataclass(frozen=True)
class Sequences:
    """Permitted lengths in tokens and what a sequence costs: its tokens, attention
    (which grows with the square) and a fixed share."""

    lengths: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    attention_tokens: int = 16_384
    fixed: int = 64

    def cost(self, length: int) -> float:
        return self.fixed + length * (1 + length / self.attention_tokens)


def best_fit(sizes: list[int], least: int, lengths: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """Bin of each piece (``sizes`` in falling order) and what each bin holds.

    New bins have the smallest permitted length that is at least ``least`` and
    holds the piece.
    """
    room: dict[int, list[int]] = defaultdict(list)  # open bins by tokens left
    free = 0  # bit r is set if a bin has r tokens left
    bins: list[int] = []
    held: list[int] = []
    for size in sizes:
        fits = free >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            own = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            left, own = lengths[bisect_left(lengths, max(size, least))], len(held)
            held.append(0)
        held[own] += size
        bins.append(own)
        left -= size
        if left:
            room[left].append(own)
            free |= 1 << left
    return bins, held


def pack(sizes: np.ndarray, sequences: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each piece, and for each bin its final length and its tokens."""
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order].tolist()
    lengths = tuple(sorted(sequences.lengths))
    shrunk = lambda held: [lengths[bisect_left(lengths, h)] for h in held]
    packings = [best_fit(falling, least, lengths) for least in lengths]
    bins, held = min(packings, key=lambda p: sum(map(sequences.cost, shrunk(p[1]))))
    of = np.empty(len(sizes), np.int64)
    of[order] = bins
    return of, np.array(shrunk(held), np.int64), np.array(held, np.int64)


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and n_tokens of each whole text, with one token for its end."""
    model = read_vocabulary(vocabulary)
    return map_texts(docs, lambda texts: [tokens_for(model).count(texts) + 1], [long("n_tokens")], ["doc_id"])


def pack_documents(docs: DataFrame, vocabulary: str | None = None, sequences: Sequences = Sequences()) -> DataFrame:
    """One row per piece of a document: the sequence it goes to and its tokens.

    Columns: doc_id, first_token and n_tokens (the piece), sequence_id,
    sequence_length and sequence_tokens (filled). Documents longer than the longest
    permitted length are cut into pieces of that length and a rest; no token is
    dropped. Null and empty texts are a single end token. Repeated rows are packed
    like any other, and an empty table gives no rows.
    """
    longest = max(sequences.lengths)
    counted = saved(count_tokens(docs, vocabulary), "token_counts")
    starts = F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))
    pieces = counted.select("doc_id", "n_tokens", F.explode(starts).alias("first_token")).select(
        "doc_id", "first_token", F.least(F.col("n_tokens") - F.col("first_token"), F.lit(longest)).alias("size")
    )
    total = counted.agg(F.sum(F.ceil(F.col("n_tokens") / longest))).first()[0] or 0
    schema = T.StructType([docs.schema["doc_id"], *map(long, ("first_token", "n_tokens", "sequence_id", "sequence_length", "sequence_tokens"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        of, length, held = pack(table.column(2).to_numpy(), sequences)
        group = TaskContext.get().partitionId() << 32
        for name, values in (("sequence_id", of + group), ("sequence_length", length[of]), ("sequence_tokens", held[of])):
            table = table.append_column(name, pa.array(values))
        yield from table.rename_columns(schema.names).to_batches()

    return pieces.repartition(max(1, -(-int(total) // GROUP_PIECES))).mapInArrow(run, schema)
