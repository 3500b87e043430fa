"""Repair of conversations whose turns are missing, empty, repeated or cut off.

A repaired conversation is empty or starts with at most one system turn,
followed by pairs of a user and an assistant turn. The cheapest edits that lead
there are found by dynamic programming over four states: nothing yet, and after
a system, user or assistant turn. What one row does to the costs of the states
is a min-plus matrix that depends only on the row's role and fault. Equal rows
in a run therefore share one matrix, and its cached binary powers carry the
costs over a run of any length. A second walk from the front then unrolls the
choices.

Only one character per row, its role and fault, is gathered for a conversation.
Texts stay in sorted rows that stream past the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcatalog.operators.numbering import number_rows
from fieldcatalog.session import materialize

WHITE = " \t\n\x0b\x0c\r"
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
#: One character for each role (the last stands for any other) and fault.
SYMBOLS = "abcdefghijklmnop"
#: Costs of the edits, and of a truncated row that stays.
DELETE, INSERT, KEEP, REROLE, STAYS_TRUNCATED = 2, 5, 0, 1, 5
#: States: 0 nothing yet, 1 after a system turn, 2 a user's, 3 an assistant's.
#: Where a turn of each role (system, user, assistant, other) leads from them.
AFTER = [{0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {}]
#: State after the turn that is due, a user's or an assistant's.
DUE = [2, 2, 3, 2]
#: Costs of completing a conversation that has no more rows.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60
#: Rows whose symbols are gathered at once.
SEGMENT = 1 << 16

Costs = tuple[int, ...]


def _row_edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a row, in the order
    of the edits' letters."""
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    edits = [("D", DELETE, state)]
    if fault < DUPLICATE:
        extra = STAYS_TRUNCATED if fault == TRUNCATED else 0
        if state in AFTER[role]:
            edits.append(("K", KEEP + extra, AFTER[role][state]))
        edits.append(("R", REROLE + extra, DUE[state]))
    return edits


@lru_cache(None)
def _transition(symbol: str, power: int) -> tuple[Costs, ...]:
    """Least cost from each state to each other over 2**power equal rows."""
    if power:
        half = _transition(symbol, power - 1)
        return tuple(tuple(min(row[m] + half[m][t] for m in range(4)) for t in range(4)) for row in half)
    rows = []
    for start in range(4):
        costs = [NEVER] * 4
        for inserts, state in enumerate((start, DUE[start], DUE[DUE[start]])):
            for _, cost, after in _row_edits(symbol, state):
                costs[after] = min(costs[after], inserts * INSERT + cost)
        rows.append(tuple(costs))
    return tuple(rows)


@lru_cache(1 << 16)
def _before(symbol: str, power: int, after: Costs) -> tuple[Costs, int]:
    """Costs to the end from before 2**power equal rows, given those after
    them. They are relative to the least, which comes second: so there are
    few different ones, and they are worked out once."""
    costs = [min(map(int.__add__, row, after)) for row in _transition(symbol, power)]
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(1 << 16)
def _choose(symbol: str, state: int, after: Costs) -> tuple[str, int]:
    """The edits of one row and the state they lead to: of the cheapest the
    first in alphabetical order."""
    before = [min(map(int.__add__, row, after)) for row in _transition(symbol, 0)]
    inserts = ""
    while True:
        options = [(edit, cost + after[to], to) for edit, cost, to in _row_edits(symbol, state)]
        options.append(("I", INSERT + before[DUE[state]], DUE[state]))
        edit, _, state = min(o for o in options if o[1] == before[state])
        if edit != "I":
            return inserts + edit, state
        inserts += edit


def _unroll(symbol: str, count: int, state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """Edits and states of every row in a run, halving it by binary powers."""
    parts = [(count, after)]
    while parts:
        count, after = parts.pop()
        if count == 1:
            edits, state = _choose(symbol, state, after)
            yield edits, state
        else:
            power = (count - 1).bit_length() - 1
            parts.append((1 << power, after))
            parts.append((count - (1 << power), _before(symbol, power, after)[0]))


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, of equally
    cheap ones the first in alphabetical order. Every edit is a letter: D
    deletes a row, I inserts a turn, K keeps a row and R gives it another role."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    costs, total, afters = END, 0, []
    for symbol, count in reversed(runs):
        afters.append(costs)
        for power in range(count.bit_length()):
            if count >> power & 1:
                costs, least = _before(symbol, power, costs)
                total += least
    total += costs[0]
    edits, state = [], 0
    for symbol, count in runs:
        for letters, state in _unroll(symbol, count, state, afters.pop()):
            edits.append(letters)
    return total, "".join(edits) + "I" * (END[state] // INSERT)


def _illegal(symbols: str) -> int:
    """Neighbours whose roles can't follow each other."""
    roles = [SYMBOLS.index(s) // 4 for s in symbols]
    return sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(roles, roles[1:]))


PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _plan(symbols: pd.Series) -> pd.DataFrame:
    rows = []
    for s in symbols:
        faults = [sum(map(s.count, SYMBOLS[fault::4])) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        rows.append((*faults, _illegal(s), *cheapest_edits(s)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def ordered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, position): rows in the order of ``turn``,
    null first, and of equal ones by role and text. Rows without a ``conv_id``
    belong to no conversation and are left out; a null role or text is empty."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return number_rows(rows, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")])


def plan_repairs(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its faults and cheapest repair.

    ``rows`` come from :func:`ordered_turns`. ``conversations`` may name
    further ``conv_id``; those without a row have no fault and no edit. ``gaps``
    counts the turn numbers missing between the first and the last. A row's
    first fault counts: ``blank`` (white space only), ``duplicate`` (role and
    text occur earlier) or ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours in a wrong order of roles. ``audit`` and
    ``cost`` are those of :func:`cheapest_edits`.
    """
    text = F.rtrim("text", F.lit(WHITE))
    short = rows.select(
        "conv_id", "position", "role", F.sha2("text", 256).alias("digest"), (text == "").alias("blank"),
        F.substring(text, -1, 1).isin(".", "!", "?").alias("ended"),
    )
    first = short.groupBy("conv_id", "role", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    role = F.when(F.col("role").startswith("s"), 0).when(F.col("role").startswith("u"), 1).when(F.col("role").startswith("a"), 2).otherwise(3)
    fault = F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(FINE)
    marked = short.join(first, "position", "left").select("conv_id", "position", F.substring(F.lit(SYMBOLS), 4 * role + fault + 1, F.lit(1)).alias("symbol"))

    def joined(df: DataFrame, keys: list, order: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(order, "symbol")))
        return df.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda p: p["symbol"]), "").alias("symbol"))

    segments = joined(marked, ["conv_id", F.floor(F.col("position") / SEGMENT).alias("segment")], "position")
    symbols = joined(segments, ["conv_id"], "segment")
    gaps = rows.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    ids = rows.select("conv_id") if conversations is None else rows.select("conv_id").union(conversations.select("conv_id"))
    every = ids.where("conv_id is not null").distinct().join(symbols, "conv_id", "left").join(gaps, "conv_id", "left")
    plan = every.select("conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), F.pandas_udf(_plan, PLAN)(F.coalesce("symbol", F.lit(""))).alias("plan"))
    return plan.select("conv_id", "gaps", "plan.*")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, role, text) of the repaired conversations, the rows of each
    one after another in one partition. Inserted turns have an empty text.

    The edits of a conversation come before its rows, and one row at a time is
    held, so the length of a conversation doesn't matter.
    """
    edits = plans.select("conv_id", F.lit(0).cast("long").alias("position"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    stream = edits.union(rows.select("conv_id", "position", "role", "text")).repartition("conv_id").sortWithinPartitions("conv_id", "position")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, due = "", 0, "user"
        for batch in batches:
            out = []
            for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    audit, at, due = text, 0, "user"
                else:
                    edit = audit[at]
                    at += 1
                    if edit != "D":
                        role = due if edit == "R" else role
                        out.append((conv, role, text))
                        due = "assistant" if role[0] == "u" else "user"
                while audit[at : at + 1] == "I":
                    out.append((conv, due, ""))
                    due = "assistant" if due == "user" else "user"
                    at += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, (pa.int64(), pa.string(), pa.string()))], names=["conv_id", "role", "text"]
            )

    return stream.mapInArrow(repair, "conv_id long, role string, text string")


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of ``role:text`` of all turns, joined by line breaks.
    The turns of a conversation must lie together, as :func:`repaired_turns`
    leaves them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != current:
                    done.append((current, state.hexdigest()))
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield _digests(done)
        yield _digests([(current, state.hexdigest())])

    return turns.mapInArrow(digest, "conv_id long, sha256 string").where("conv_id is not null")


def _digests(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of every conversation (see :func:`plan_repairs`) and the
    digest of its repaired turns. Further columns of ``turns`` are ignored; an
    empty table has an empty report."""
    rows = ordered_turns(turns)
    plans = materialize(plan_repairs(rows, conversations), "repair-plans")
    digests = turn_digests(repaired_turns(rows, plans))
    nothing = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, "conv_id", "left").select(*plans.columns, F.coalesce("sha256", nothing).alias("repaired_sha256"))
