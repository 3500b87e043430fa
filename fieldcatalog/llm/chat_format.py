"""Formatting of conversations as training text with a loss mask.

A turn is written as ``### role:``, a line break, its text, ``</turn>`` and a
line break. A backslash inside a role or text is doubled, and one is put
before every ``###`` and ``</turn>`` there, so a text can neither open nor
close a turn and the input can be read back exactly.

The rows of a conversation lie together and in order. The bytes of a batch
are assembled column-wise: the lengths of all headers, texts and turn ends
give their offsets by a running sum, and numpy copies them to their places in
one preallocated buffer that becomes the Arrow column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, END = "### ", "</turn>"
HEAD_END, TURN_END = ":\n", END + "\n"
ESCAPED = re.compile(r"\\(\\|###|</turn>|:\n)")
TURN = re.compile(r"### ((?:[^\\:]|\\.|:(?!\n))*):\n((?:[^\\<]|\\.|<(?!/turn>))*+)</turn>\n", re.S)
LEARNED = "assistant"


def _escaped(text: Column) -> Column:
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for control in ("###", END, HEAD_END):
        text = F.replace(text, F.lit(control), F.lit("\\" + control))
    return text


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column without nulls."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All turns one after another as bytes, and the end of each turn."""
    n = len(roles)
    fixed = [np.frombuffer(x.encode(), np.uint8) for x in (OPEN, HEAD_END, TURN_END)]
    (role_bytes, role_at), (text_bytes, text_at) = _buffer(roles), _buffer(texts)
    lengths = np.empty((n, 5), np.int64)
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = map(len, fixed)
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    ends = np.cumsum(lengths.ravel()).reshape(n, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for k, part in zip((0, 2, 4), fixed):
        out[starts[:, k, None] + np.arange(len(part))] = part
    for k, data, at in ((1, role_bytes, role_at), (3, text_bytes, text_at)):
        target = np.repeat(starts[:, k] - at[:-1], lengths[:, k]) + np.arange(at[0], at[-1])
        out[target] = data[at[0] : at[-1]]
    return out, ends[:, -1]


def _characters(data: np.ndarray) -> np.ndarray:
    """Number of characters before each byte of UTF-8 text, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def format_chats(chats: DataFrame, learned: str = LEARNED) -> DataFrame:
    """(conv_id, formatted, loss_mask): one row per conversation.

    Turns come in the order of ``turn`` (null first), of equal ones by role
    and text; repeated rows are turns of their own. A null role or text is
    empty. ``loss_mask`` lists the (start, end) character positions in
    ``formatted`` of the texts whose role is ``learned``.
    """
    rows = (
        chats.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.col("role").alias("_role"), F.col("text").alias("_text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "_role", "_text")
        .select("conv_id", _escaped(F.col("_role")).alias("role"), _escaped(F.col("_text")).alias("text"))
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if not len(ids):
                continue
            # The last conversation of a batch may go on in the next one.
            cut = int(np.searchsorted(ids, ids[-1]))
            if kept and kept[0].column(0)[0].as_py() != ids[0] or cut:
                yield _conversations([*kept, batch.slice(0, cut)], learned)
                kept = []
            kept.append(batch.slice(cut))
        if kept:
            yield _conversations(kept, learned)

    return rows.mapInArrow(assemble, "conv_id long, formatted string, loss_mask array<struct<start: long, end: long>>")


def _conversations(parts: list[pa.RecordBatch], learned: str) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()
    if not rows:
        return pa.RecordBatch.from_pylist([], schema=SCHEMA)
    ids, roles, texts = rows[0].columns
    ids = ids.to_numpy()
    data, ends = _assemble(roles, texts)
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    last = np.append(first[1:], len(ids))
    offsets = np.concatenate([[0], ends[last - 1]])
    chars = _characters(data)
    mine = np.asarray([r == learned for r in roles.to_pylist()])
    conversation = np.repeat(np.arange(len(first)), last - first)
    stop = ends - len(TURN_END)
    base = chars[offsets[conversation]]
    length = np.diff(_buffer(texts)[1])
    starts, stops = (chars[stop - length] - base)[mine], (chars[stop] - base)[mine]
    spans = pa.StructArray.from_arrays([pa.array(starts), pa.array(stops)], names=["start", "end"])
    per = np.concatenate([[0], np.cumsum(np.bincount(conversation[mine], minlength=len(first)))])
    text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[first]), text.cast(pa.string()), pa.ListArray.from_arrays(pa.array(per.astype(np.int32)), spans)], schema=SCHEMA
    )


SCHEMA = pa.schema(
    [("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_mask", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]
)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation the number and digest of the turns read back from
    the formatted text, and the length and digest of what the mask covers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, mask in zip(*(c.to_pylist() for c in batch.columns)):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in mask)
                rows.append((conv, len(turns), "".join(f"{r}\n{t}\n" for r, t in turns), loss, len(text)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(list(zip(*rows)) or [[]] * 5, (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()))],
                names=["conv_id", "n_turns", "turns", "loss", "formatted_chars"],
            )

    rows = formatted.select("conv_id", "formatted", "loss_mask").mapInArrow(
        read, "conv_id long, n_turns long, turns string, loss string, formatted_chars long"
    )
    return rows.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def format_and_check_chats(chats: DataFrame) -> DataFrame:
    """Format conversations and describe them by what is read back."""
    return chat_digests(format_chats(chats))
