"""SentencePiece encoding and decoding with a byte-pair-merge vocabulary.

Merging pairs until nothing merges gives every prefix of a word a unique last
token. A word is therefore encoded from left to right: an automaton finds the
pieces that end at each position, the one that can follow the last token of
the text before it is stored, and the ids are read backwards from the end. A
pair of tokens can stand side by side if no merge across their border would
have come before the merges that built them.

Pieces never span a space and never mix letters with other characters, so a
text is encoded as a chain of short chunks, and each task remembers the ids of
the chunks it has met.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcatalog.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Chunks a task remembers before it starts afresh; bounds its memory only.
REMEMBERED = 300_000
#: Texts handled at once.
TEXTS = 500
CHUNK = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[^\w{SPACE}]|[\d_¹²³])+)|{SPACE}+")
NEVER = 1 << 40

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceTable:
    """Pieces of a model with their merge order; plain data that Spark can
    send to tasks. ``pieces``: id to text; ``rank``: text to merge order (0
    merges first); ``byte_ids``: byte to id; ``silent``: ids without text."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or not spec.trainer_spec.byte_fallback:
            raise ValueError("only merge models with byte fallback are supported")
        if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix:
            raise ValueError("only models that keep the text as it is are supported")
        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.pieces = [sp.id_to_piece(i) for i in ids]
        self.end_id = sp.eos_id()
        self.silent = {i for i in ids if sp.is_control(i) or sp.is_unknown(i)}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if sp.is_byte(i)}
        special = self.silent | set(self.byte_ids.values())
        self.ids = {self.pieces[i]: i for i in ids if i not in special}
        merged = [p for p in self.ids if len(p) > 1]
        runs = [p for p in merged if not p.strip(SPACE)]
        words = sorted((p for p in merged if p.strip(SPACE)), key=lambda p: -sp.get_score(self.ids[p]))
        lowest = min((sp.get_score(self.ids[p]) for p in words), default=0.0)
        if any(sp.get_score(self.ids[p]) >= lowest for p in runs):
            raise ValueError("runs of spaces must merge after all words")
        if any(not CHUNK.fullmatch(p) for p in merged):
            raise ValueError("a piece spans the border of two chunks")
        self.rank = {p: k for k, p in enumerate(words)}
        self.run_score = {len(p): sp.get_score(self.ids[p]) for p in runs}


class Encoder(dict):
    """Maps a chunk to its ids as int32 bytes, computing each chunk once."""

    def __init__(self, table: PieceTable) -> None:
        super().__init__()
        self.table, self.rank, self.words = table, table.rank, Words(self)
        self.ends = ahocorasick.Automaton()
        for piece in table.ids:
            self.ends.add_word(piece, (piece, len(piece) - 1))
        self.ends.make_automaton()
        self.fits = lru_cache(1 << 17)(self._fits)
        self.halves = lru_cache(1 << 16)(self._halves)
        self.spaces = lru_cache(1 << 10)(self._spaces)

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two tokens whose merge makes ``piece``."""
        parts = list(piece)
        while len(parts) > 2:
            best, k = min((self.rank.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if best == NEVER:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts[0], "".join(parts[1:])

    def _fits(self, left: str, right: str) -> bool:
        """Whether the two tokens stay apart when their joined text is merged.

        Undoes the merges next to the border, latest first. A merge across
        the border that comes before the merge just undone would have been
        made instead. Of equal merges the left one comes first.
        """
        before, rank = NEVER, self.rank
        while True:
            if rank.get(left + right, NEVER) < before:
                return False
            a, b = (rank.get(x, -1) for x in (left, right))
            if a < 0 and b < 0:
                return True
            if a > b:
                before, left = a, self.halves(left)[1]
            else:
                before, right = b + 1, self.halves(right)[0]

    def _spaces(self, n: int) -> list[int]:
        """Ids of ``n`` spaces that joined no word: best score first, then leftmost."""
        score, size, after = self.table.run_score, [1] * n, list(range(1, n + 1))
        before = list(range(-1, n - 1))
        queue = [(-score[2], i, 2) for i in range(n - 1)] if 2 in score else []
        heapify(queue)
        while queue:
            _, i, length = heappop(queue)
            j = after[i] if size[i] else n
            if j >= n or size[i] + size[j] != length:
                continue
            size[i], size[j], after[i] = length, 0, after[j]
            if after[i] < n:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and size[x] + size[y] in score:
                    heappush(queue, (-score[size[x] + size[y]], x, size[x] + size[y]))
        return [self.table.ids[SPACE * k] for k in size if k]

    def tokens(self, text: str) -> list[str]:
        """Tokens of a chunk with at most one leading space."""
        last, fits = list(text), self.fits  # a character without a piece stays as it is
        done = -1
        for end, (piece, before) in self.ends.iter(text):
            # The longest piece comes first; exactly one of them fits.
            if end != done and (before == end or fits(last[end - before - 1], piece)):
                last[end], done = piece, end
        out, k = [], len(text) - 1
        while k >= 0:
            out.append(last[k])
            k -= len(last[k])
        return out[::-1]

    def __missing__(self, chunk: str) -> bytes:
        self[chunk] = found = self.ids_of(chunk)
        return found

    def ids_of(self, chunk: str) -> bytes:
        """Ids of any chunk as int32 bytes."""
        table, word = self.table, chunk.lstrip(SPACE)
        lead = len(chunk) - len(word)
        tokens = self.tokens(SPACE * min(lead, 1) + word) if word else []
        if tokens and tokens[0] == SPACE:
            tokens = tokens[1:]
        elif word:
            lead -= min(lead, 1)
        ids = self.spaces(lead) if lead else []
        try:
            ids = ids + [table.ids[token] for token in tokens]
        except KeyError:
            for token in tokens:
                ids = ids + ([table.ids[token]] if token in table.ids else [table.byte_ids[b] for b in token.encode()])
        return array("i", ids).tobytes()

    def forget(self) -> None:
        self.clear()
        self.words.clear()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as int32 bytes."""
        if len(self) + len(self.words) > REMEMBERED:
            self.forget()
        if not text:
            return b""
        if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
            return b"".join(map(self.__getitem__, CHUNK.findall(SPACE + text.replace(" ", SPACE))))
        return b"".join(map(self.words.__getitem__, text.split(" ")))


class Words(dict):
    """Maps a word between single spaces to the ids of its chunks."""

    def __init__(self, chunks: Encoder) -> None:
        super().__init__()
        self.chunks = chunks

    def __missing__(self, word: str) -> bytes:
        first, *rest = CHUNK.findall(SPACE + word)
        if rest:
            found = self[first[1:]] + b"".join(map(self.chunks.__getitem__, rest))
        else:
            found = self.chunks.ids_of(first)
        self[word] = found
        return found


class Decoder:
    """Turns ids back into text; bytes that are no UTF-8 become U+FFFD each."""

    def __init__(self, table: PieceTable) -> None:
        self.parts = [p.encode() for p in table.pieces]
        for i in table.silent:
            self.parts[i] = b""
        for byte, i in table.byte_ids.items():
            self.parts[i] = bytes([byte])

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.parts.__getitem__, ids)).decode("utf-8", "each_byte").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS):
            yield batch.slice(start, TEXTS)


@lru_cache(1)
def _table(model: bytes) -> PieceTable:
    return PieceTable(model)


@lru_cache(1)
def _encoder(model: bytes) -> Encoder:
    return Encoder(_table(model))


@lru_cache(1)
def _decoder(model: bytes) -> Decoder:
    return Decoder(_table(model))


def encode_pieces(df: DataFrame, model: bytes, text: str = "text", key: str = "doc_id", decoded: bool = False) -> DataFrame:
    """(key, ids) of every row: the ids that the SentencePiece library gives
    for the whole text, then the end id. A null or empty text has the end id
    only; repeated rows stay. With ``decoded``, a column ``text`` holds what
    the ids spell, decoded in the same task."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        end = np.array([encoder.table.end_id], np.int32).tobytes()
        for batch in _slices(batches):
            found = [encoder.encode(t or "") + end for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(found))]))
            columns = {key: batch.column(0), "ids": ids}
            if decoded:
                spell = _decoder(sent.value).decode
                columns["text"] = pa.array([spell(array("i", x)) for x in found], pa.string())
            yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()  # Spark keeps the process for later tasks of any kind

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(encode, f"`{key}` {kind}, ids array<int>" + ", text string" * decoded)


def decode_pieces(df: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """(key, ids, text) of every row: ``text`` is what the ids spell. Null
    ids give an empty text."""
    sent = df.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(sent.value)
        for batch in _slices(batches):
            texts = [decoder.decode(x.as_py() or []) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=[key, "ids", "text"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "ids").mapInArrow(decode, f"`{key}` {kind}, ids array<int>, text string")


def model_bytes(folder: str | None = None) -> bytes:
    """The vocabulary file of a folder, by default that in TOKENIZER_DIR. The
    session reads it once and sends it to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document its number of ids and the digests of the ids and of the
    text they decode to."""
    return encode_pieces(docs, model, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encode_documents(read_table(spark, data_dir, "documents"), model_bytes())
