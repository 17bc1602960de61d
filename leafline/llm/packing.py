"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only lengths matter for where a piece goes, so the packing is solved on the
counts of each length (at most as many as a sequence has tokens, whatever the
corpus size). First, sets that dominate every alternative are fixed for good, as
in Martello and Toth's reduction: a piece with the one that fills its sequence
exactly, or, where at most one other piece fits beside it, with the longest that
does. Best fit places the rest, longest first. Pieces then find their place by
their rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leafline.llm.frames import staged
from leafline.llm.word_tokens import encode_texts, tokenizer_path
from leafline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: Groups that the pieces of one length are ranked in, so that a common length is spread over tasks.
RANK_GROUPS = 256


def cut_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, token_ids`` of every document of ``doc_id, text``.

    A document is its token ids and a separator (null texts are empty); longer
    ones are cut every ``capacity`` tokens. ``token_ids`` are little-endian
    unsigned 32-bit numbers.
    """
    path = tokenizer_path() if tokenizer is None else tokenizer
    docs = docs.select("doc_id", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, ids = [], [], [], []
            for row, tokens in enumerate(encode_texts(batch.column("text"), path)):
                tokens = np.append(tokens, np.uint32(SEPARATOR))
                for start in range(0, len(tokens), capacity):
                    part = tokens[start:start + capacity]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(part))
                    ids.append(part.astype("<u4").tobytes())
            starts = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array((starts // capacity).astype(np.int32)),
                 pa.array(starts), pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


class Run(NamedTuple):
    """``each`` pieces of one length side by side at ``offset`` in each of ``sequences`` sequences from ``first``."""

    length: int
    each: int
    first: int
    sequences: int
    offset: int


class _Bins:
    """Groups of equally filled sequences."""

    def __init__(self, capacity: int):
        self.capacity, self.opened, self.runs = capacity, 0, []
        self.open: dict[int, list[tuple[int, int]]] = {}  # room left -> (first sequence, how many)

    def add(self, first: int, sequences: int, room: int, length: int, each: int) -> int:
        self.runs.append(Run(length, each, first, sequences, self.capacity - room))
        return room - each * length

    def start(self, sequences: int) -> int:
        self.opened += sequences
        return self.opened - sequences

    def leave_open(self, first: int, sequences: int, room: int) -> None:
        if sequences and room:
            self.open.setdefault(room, []).append((first, sequences))


def _fix_dominating_sets(counts: np.ndarray, bins: _Bins) -> None:
    """Take out of ``counts`` the sets that no other choice can beat."""
    capacity = bins.capacity

    def fix(length: int, partner: int | None) -> None:
        n = counts[length] if partner is None else counts[length] // 2 if partner == length else min(counts[length], counts[partner])
        first = bins.start(int(n))
        room = bins.add(first, int(n), capacity, length, 1)
        counts[length] -= n
        if partner is not None:
            bins.add(first, int(n), room, partner, 1)
            counts[partner] -= n

    for length in range(capacity, 0, -1):
        while counts[length]:
            room = capacity - length
            others = counts[:room + 1].copy()
            if length <= room:
                others[length] -= 1
            fitting = np.flatnonzero(others)
            if not len(fitting):
                fix(length, None)
                break
            least_pair = np.repeat(fitting[:2], np.minimum(others[fitting[:2]], 2))[:2]
            if fitting[-1] != room and len(least_pair) == 2 and least_pair.sum() <= room:
                break  # two others can share the room: left to best fit
            fix(length, int(fitting[-1]))


def _best_fit(counts: np.ndarray, bins: _Bins) -> None:
    """Place the remaining pieces, longest first, where they leave the least room."""
    for length in range(bins.capacity, 0, -1):
        left = int(counts[length])
        for room in sorted(r for r in bins.open if r >= length):
            each = room // length
            groups = bins.open.pop(room)
            while groups and left:
                first, sequences = groups.pop()
                full = min(sequences, left // each)
                if full:
                    bins.leave_open(first, full, bins.add(first, full, room, length, each))
                    left -= full * each
                if full < sequences and left:  # the last pieces of this length
                    bins.leave_open(first + full, 1, bins.add(first + full, 1, room, length, left))
                    left, full = 0, full + 1
                bins.leave_open(first + full, sequences - full, room)
            for first, sequences in groups:
                bins.leave_open(first, sequences, room)
            if not left:
                break
        each = bins.capacity // length
        for sequences, filled in ((left // each, each), (1, left % each)):
            if sequences and filled:
                first = bins.start(sequences)
                bins.leave_open(first, sequences, bins.add(first, sequences, bins.capacity, length, filled))


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Where the pieces of each length go, given how many there are."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    bins = _Bins(capacity)
    _fix_dominating_sets(left, bins)
    _best_fit(left, bins)
    return bins.runs


def _placer(runs: list[Run]):
    """A mapper from ``length, rank`` to ``sequence_id, offset``."""
    by_length: dict[int, tuple[np.ndarray, ...]] = {}
    table = pd.DataFrame(runs, columns=list(Run._fields))
    for length, part in table.groupby("length"):
        taken = (part["each"] * part["sequences"]).to_numpy(np.int64)
        by_length[int(length)] = (np.cumsum(taken) - taken, *(part[c].to_numpy(np.int64) for c in ("each", "first", "offset")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        lengths, ranks = lengths.to_numpy(np.int64), ranks.to_numpy(np.int64)
        out = np.zeros((2, len(lengths)), np.int64)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            starts, each, first, offset = by_length[int(length)]
            run = np.searchsorted(starts, ranks[rows], "right") - 1
            nth = ranks[rows] - starts[run]
            out[0, rows] = first[run] + nth // each[run]
            out[1, rows] = offset[run] + nth % each[run] * length
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    return place


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added; ``length`` runs from 1 to ``capacity``.

    ``pieces`` is read several times and has to give the same rows each time:
    pass a table or a staged frame. Equal rows share a length, so they may trade
    places without changing the result.
    """
    columns = pieces.columns
    rows = pieces.withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(RANK_GROUPS)).cast("int"))
    counted = staged(rows.groupBy("length", "_group").agg(F.count("*").alias("_n")), "length-counts")
    runs = plan_sequences({r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("_n").alias("n")).collect()}, capacity)
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counted.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_group").orderBy(*columns)
    ranked = rows.withColumn("_rank", F.row_number().over(order)).join(offsets, ["length", "_group"])
    placed = ranked.withColumn("_place", _placer(runs)("length", F.col("_before") + F.col("_rank") - 1))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame) -> DataFrame:
    """Every piece of every document with its checksum and its place in a sequence."""
    pieces = cut_documents(docs).withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(staged(pieces, "pieces"))


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed_documents(read_table(spark, base_dir, "documents"))
