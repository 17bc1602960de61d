"""Repair the structure of damaged conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Every turn is kept (K), given another role (R) or
deleted (D), and empty turns are inserted (I); the letters in order are the audit
of a repair. Of the cheapest repairs, the one with the least audit is taken.

A conversation is cut into runs of consecutive turns. For every pair of states
(:data:`STATES`) that a stretch of turns can start and end in, a table holds the
least cost and the rank of its audit among those with the same start. Tables of
stretches of 1, 2, 4, 8, ... turns come from joining two of half the length:
costs add up, ranks settle equal costs, and a pointer keeps the state in the
middle. Following the pointers down again reads the least path of all turns at
once. Runs join in the same way, so the turns of a very long conversation stay
spread over tasks; only one small table for each run meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructType

from leafline.llm.frames import content_key, staged

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: What came last: nothing, a system, a user or an assistant turn.
STATES = ("", "s", "u", "a")
#: The state that an inserted or renamed turn leads to from each state.
AFTER = (2, 2, 3, 2)
#: Inserted turns that end a conversation from each state.
TAIL = (0, 2, 1, 0)
FINE, TRUNCATED, DOOMED = range(3)
WHITE_SPACE = " \t\n\x0b\x0c\r"
NEVER = 1 << 40
#: Turns that are worked on at a time.
BLOCK_TURNS = 1 << 14


class Table(NamedTuple):
    """For each start and end state (the last two axes): least cost, and rank of the audit among those of the start."""

    cost: np.ndarray
    rank: np.ndarray


def _ranks(keys: np.ndarray) -> np.ndarray:
    return keys.argsort(-1, kind="stable").argsort(-1, kind="stable")


@cache
def single_turns() -> tuple[Table, np.ndarray]:
    """Tables and audits of one turn, by ``3 * role + fault``; the last table changes nothing.

    The role is an index of STATES, where 0 stands for any other role. Inserted
    turns count with the turn that follows them.
    """
    cost, label = np.full((13, 4, 4), NEVER), np.full((13, 4, 4), "~", object)

    def offer(symbol: int, start: int, end: int, price: int, audit: str) -> None:
        if (price, audit) < (cost[symbol, start, end], label[symbol, start, end]):
            cost[symbol, start, end], label[symbol, start, end] = price, audit

    for role, fault, start in product(range(4), range(3), range(4)):
        at, symbol = start, 3 * role + fault
        for inserted in range(3):
            price, audit, extra = INSERT_COST * inserted, INSERT * inserted, TRUNCATED_COST * (fault == TRUNCATED)
            offer(symbol, start, at, price + DELETE_COST, audit + DELETE)
            if fault != DOOMED:
                offer(symbol, start, AFTER[at], price + extra + RENAME_COST, audit + RENAME)
                if role and (role == AFTER[at] or (role, at) == (1, 0)):
                    offer(symbol, start, role, price + extra, audit + KEEP)
            at = AFTER[at]
    for state in range(4):
        offer(12, state, state, 0, "")
    order = np.vectorize(sorted(set(label.ravel())).index)(label)
    return Table(cost, _ranks(order)), label


def join_tables(first: Table, second: Table) -> tuple[Table, np.ndarray]:
    """The table of two stretches one after the other, and the state between them for each start and end."""
    through = (first.cost[..., :, :, None] + second.cost[..., None, :, :]) * 4 + first.rank[..., :, :, None]
    middle = through.argmin(-2)
    cost = np.minimum(np.take_along_axis(through, middle[..., None, :], -2)[..., 0, :] // 4, NEVER)
    before = np.take_along_axis(first.rank, middle, -1)
    after = np.take_along_axis(second.rank, middle, -2)
    return Table(cost, _ranks(4 * before + after + 16 * (cost >= NEVER))), middle


def fold(symbols: np.ndarray) -> tuple[Table, list[np.ndarray]]:
    """The table of each row of ``symbols`` (a power of two wide), and the pointers of every doubling."""
    turns, _ = single_turns()
    table, pointers = Table(turns.cost[symbols], turns.rank[symbols]), []
    while table.cost.shape[1] > 1:
        table, middle = join_tables(Table(*(t[:, ::2] for t in table)), Table(*(t[:, 1::2] for t in table)))
        pointers.append(middle)
    return Table(*(t[:, 0] for t in table)), pointers


def unfold(pointers: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The states before and after every turn on the least path of each row from ``start`` to ``end``."""
    states = np.stack([start, end], 1)
    for middle in reversed(pointers):
        rows, places = np.indices(middle.shape[:2])
        between = middle[rows, places, states[:, :-1], states[:, 1:]]
        wider = np.empty((len(states), 2 * middle.shape[1] + 1), np.int64)
        wider[:, ::2], wider[:, 1::2] = states, between
        states = wider
    return states


def _padded(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices and symbols of runs of about the same length, filled up to a power of two."""
    widths = np.array([max(1, 1 << (len(r) - 1).bit_length()) if r else 1 for r in runs])
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        step = max(1, BLOCK_TURNS // int(width))
        for part in (rows[k:k + step] for k in range(0, len(rows), step)):
            yield part, np.frombuffer(b"".join(runs[i].ljust(width, b"\x0c") for i in part), np.uint8).reshape(len(part), width)


@F.pandas_udf(BinaryType())
def _run_tables(runs: pd.Series) -> pd.Series:
    """Costs and ranks of each run, as 32 little-endian 64-bit numbers."""
    found = np.empty(len(runs), object)
    for rows, symbols in _padded(runs.tolist()):
        table, _ = fold(symbols)
        both = np.concatenate([table.cost, table.rank], 1).astype("<i8")
        found[rows] = [t.tobytes() for t in both]
    return pd.Series(found)


@F.pandas_udf(StructType().add("cost", LongType()).add("borders", ArrayType(IntegerType())))
def _route(tables: pd.Series) -> pd.DataFrame:
    """The least cost of each conversation, given its runs' tables in order, and the state at every border of runs."""
    costs, borders = [], []
    for runs in tables:
        both = np.stack([np.frombuffer(t, "<i8").reshape(8, 4) for t in runs])
        cost, rank = both[:, :4], both[:, 4:]
        rest = [np.array(TAIL) * INSERT_COST]
        for k in range(len(runs) - 1, -1, -1):
            rest.append((cost[k] + rest[-1]).min(-1))
        state, path = 0, [0]
        for k in range(len(runs)):
            state = int(((cost[k, state] + rest[len(runs) - 1 - k]) * 4 + rank[k, state]).argmin())
            path.append(state)
        costs.append(int(rest[-1][0]))
        borders.append(path)
    return pd.DataFrame({"cost": costs, "borders": borders})


@F.pandas_udf(ArrayType(StructType().add("edit", StringType()).add("role", StringType()).add("at", IntegerType())))
def _edits(runs: pd.Series, starts: pd.Series, ends: pd.Series, closing: pd.Series) -> pd.Series:
    """The edits of each run: the letter, the role given (null if it stays) and the turn's place in the run (null if inserted)."""
    _, labels = single_turns()
    found, runs = np.empty(len(runs), object), runs.tolist()
    for rows, symbols in _padded(runs):
        _, pointers = fold(symbols)
        states = unfold(pointers, starts.to_numpy()[rows], ends.to_numpy()[rows])
        audits = labels[symbols, states[:, :-1], states[:, 1:]]
        for row, path, audit in zip(rows, states.tolist(), audits):
            steps, at = [], path[0]
            letters = [(k, letter) for k in range(len(runs[row])) for letter in audit[k]]
            letters += [(None, INSERT)] * (TAIL[path[-1]] if closing[row] else 0)
            for k, letter in letters:
                if letter in (INSERT, RENAME):
                    at = AFTER[at]
                    steps.append({"edit": letter, "role": "user" if at == 2 else "assistant", "at": None if letter == INSERT else k})
                else:
                    at = path[k + 1]
                    steps.append({"edit": letter, "role": None, "at": k})
            found[row] = steps
    return pd.Series(found)


def mark_faults(turns: DataFrame) -> DataFrame:
    """``conversation, conv_id, known, turn, role, text, copies, fault``: distinct turns and their first fault.

    ``fault`` is blank, duplicate (role and text occurred earlier in the conversation), truncated (no
    closing mark at the end) or null. Further copies of a turn within its place are duplicates too.
    """
    space = F.lit(" ")
    # A conversation without an id is one of its own; inside a struct, null ids are equal in joins.
    rows = turns.select(F.struct("conv_id").alias("conversation"), F.col("turn").isNotNull().alias("known"), "turn",
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    rows = staged(rows.withColumn("said", content_key(F.concat("role", F.lit("\0"), "text"))), "distinct-turns")
    first = staged(rows.groupBy("conversation", "said").agg(F.min(F.struct("known", F.coalesce("turn", F.lit(0)))).alias("first")), "first-said")
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    later = F.struct("known", F.coalesce("turn", F.lit(0))) > F.col("first")
    fault = F.when(trimmed == "", "blank").when(later, "duplicate").when(~F.right(trimmed, F.lit(1)).isin(*".!?"), "truncated")
    return rows.join(first, ["conversation", "said"]).select("conversation", "known", "turn", "role", "text", "copies", fault.alias("fault"))


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive turns of one conversation in a batch, as one row each; ``run`` numbers them in order."""
    run = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conversation").field(0)
        same = [a == b for a, b in zip(ids.to_pylist(), ids.slice(1).to_pylist())]
        edges = np.concatenate([[0], np.flatnonzero(~np.array(same, bool)) + 1, [batch.num_rows]]).astype(np.int32)
        symbols, copies = batch.column("symbol").to_pylist(), batch.column("copies").to_pylist()
        spread = np.repeat(np.arange(batch.num_rows), copies)
        ends = np.concatenate([[0], np.cumsum(copies)])[edges]
        # The first copy of a turn stands for it, the others have to go.
        first = np.concatenate([[True], spread[1:] != spread[:-1]])
        marks = np.array(symbols, np.uint8)[spread]
        marks = np.where(first, marks, marks // 3 * 3 + DOOMED).astype(np.uint8)
        texts = batch.column("text").take(pa.array(spread, mask=~first))
        turns = pa.StructArray.from_arrays([batch.column("role").take(pa.array(spread)), texts], ["role", "text"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conversation").take(pa.array(edges[:-1])), pa.array(run + np.arange(len(edges) - 1)),
             pa.array([marks[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
             pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), turns)],
            names=["conversation", "run", "symbols", "turns"])
        run += len(edges) - 1


def _illegal(runs: Column) -> Column:
    """Neighbouring turns, of all runs in order, whose roles do not follow each other in a sound conversation."""
    initials = F.array_join(F.transform(runs, lambda r: r["initials"]), "")
    # A look-ahead lets matches overlap.
    return F.greatest(F.length(initials) - 1, F.lit(0)) - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    Turns are ordered by ``turn``, nulls first, then by role and text. Null roles
    and texts count as one space; null ids form one conversation.

    Returns a report, ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``
    for each conversation, and the repaired turns, ``conv_id, run, steps``: ``steps`` holds
    ``edit, role, text`` of consecutive turns, deleted ones included (without their text if they
    are further copies within a place), and runs follow by number.
    """
    marked = staged(mark_faults(turns), "marked-turns")
    role = F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, STATES[1:])), F.left("role", F.lit(1))), F.lit(0)), F.lit(0))
    fault = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), DOOMED).otherwise(FINE)
    order = ["conversation", "known", "turn", "role", "text"]
    sorted_turns = marked.withColumn("symbol", (3 * role + fault).cast("int")).repartitionByRange(*order).sortWithinPartitions(*order)
    kind = marked.schema["conversation"].dataType.simpleString()
    runs = staged(sorted_turns.mapInArrow(_cut_runs, f"conversation {kind}, run long, symbols binary, turns array<struct<role:string,text:string>>"), "runs")

    initials = F.array_join(F.transform("turns", lambda t: F.rpad(F.left(t["role"], F.lit(1)), 1, "?")), "")
    tables = runs.select("conversation", F.struct("run", _run_tables("symbols").alias("table"), initials.alias("initials")).alias("r"))
    grouped = staged(tables.groupBy("conversation").agg(F.sort_array(F.collect_list("r")).alias("runs")), "run-tables")
    routed = staged(grouped.select("conversation", F.transform("runs", lambda r: r["run"]).alias("runs"), _illegal(F.col("runs")).cast("long").alias("illegal"),
                                   _route(F.transform("runs", lambda r: r["table"])).alias("path")), "routes")
    borders = routed.select("conversation", F.posexplode("runs").alias("k", "run"), F.size("runs").alias("n"), "path").select(
        "run", F.get("path.borders", F.col("k")).alias("start"), F.get("path.borders", F.col("k") + 1).alias("end"), (F.col("k") + 1 == F.col("n")).alias("closing"))
    steps = runs.join(borders, "run").select("conversation", "run", "turns", _edits("symbols", "start", "end", "closing").alias("steps"))

    def step(s: Column) -> Column:
        turn = F.get("turns", s["at"])
        return F.struct(s["edit"].alias("edit"), F.coalesce(s["role"], turn["role"]).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    repaired = staged(steps.select(F.col("conversation.conv_id").alias("conv_id"), "run", F.transform("steps", step).alias("steps")), "repaired")

    def times(what: str, extra: Column | int = 0) -> Column:
        return F.sum(F.when(F.col("fault") == what, F.col("copies") if what != "truncated" else F.lit(1)).otherwise(0) + extra).alias(what)

    first_of_many = F.when(F.coalesce(F.col("fault"), F.lit("truncated")) == "truncated", F.col("copies") - 1).otherwise(0)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    counts = marked.groupBy("conversation").agg(gaps, times("blank"), times("duplicate", first_of_many), times("truncated"))
    letters = F.array_join(F.transform("steps", lambda s: s["edit"]), "")
    audits = repaired.groupBy(F.struct("conv_id").alias("conversation")).agg(F.array_sort(F.collect_list(F.struct("run", letters.alias("audit")))).alias("parts"))
    report = counts.join(routed, "conversation").join(audits, "conversation").select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", F.col("path.cost").alias("cost"),
        F.array_join(F.transform("parts", lambda p: p["audit"]), "").alias("audit"))
    return report, repaired
