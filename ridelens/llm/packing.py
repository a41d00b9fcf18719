"""Packing tokenised documents into fixed windows by best-fit decreasing.

Documents longer than a window are first cut into full windows; what is left of
each document (always shorter than a window) is packed with the remainders of
others: longest first, each into the open window with the least room that still
takes it.

Tokenising runs where the text lies and only one small row per piece is
shuffled.  Pieces are dealt evenly over bins of about ``pieces_per_bin``, and
each bin is packed on its own, so the number of tasks grows with the input while
the work and memory of one task do not.  The room lost at the end of a bin is at
most part of a few windows.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tokenizer_files import tokenizer_path
from ridelens.llm.words import WordCache, kept_by_worker, spaced_words, text_blocks

WINDOW = 2048
END_OF_TEXT = 1
PIECES_PER_BIN = 4096
#: Distinct words whose ids a worker remembers, and characters of text that it treats at a time.
REMEMBERED_WORDS = 250_000
BLOCK_CHARS = 500_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteVocabulary:
    """Byte-level BPE ids of words, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as handle:
            content = json.load(handle)
        added = {token["content"]: token["id"] for token in content["added_tokens"]}
        # Byte-level vocabularies show printable bytes as themselves and the others from code point 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(byte): byte for byte in shown}
        hidden = [byte for byte in range(256) if byte not in set(shown)]
        byte_of |= {chr(256 + i): byte for i, byte in enumerate(hidden)}
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in content["model"]["vocab"].items()
                 if piece not in added}
        self.special = set(added)
        self.encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.cache = WordCache(self._encode_words, max_words=REMEMBERED_WORDS)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encode = self.encoding.encode_ordinary
        return [_packed_ids(encode(word)) for word in words]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of every text; names of special tokens inside a text become those tokens."""
        words = [spaced_words(text) for text in texts]
        ids = self.cache.values([word for text in words for word in text])
        out, at = [], 0
        for text, parts in zip(texts, words):
            if any(name in text for name in self.special):
                out.append(_packed_ids(self.encoding.encode(text, allowed_special="all")))
            else:
                out.append(b"".join(ids[at:at + len(parts)]))
            at += len(parts)
        return out


@kept_by_worker
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


class OpenWindows:
    """Open windows by room left, under a segment tree that finds the tightest fit.

    Leaf ``r`` counts the windows with room ``r``; an inner node counts its
    leaves, so the smallest room of at least ``length`` is found in a climb and a
    descent of the tree.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window_id: int) -> None:
        self.windows[room].append(window_id)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, window id)`` of the tightest window that takes ``length``."""
        node = self.leaves + length
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.windows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of every length (1 to ``window``); equal lengths keep their order."""
    order = np.argsort(-lengths, kind="stable")
    numbers, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_windows, opened = OpenWindows(window), 0
    for at in order.tolist():
        length = int(lengths[at])
        found = open_windows.take(length)
        if found is None:
            found = window, opened
            opened += 1
        room, number = found
        numbers[at], offsets[at] = number, window - room
        if room > length:
            open_windows.add(room - length, number)
    return numbers, offsets


def token_pieces(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, end_id: int = END_OF_TEXT,
                 id_column: str = "doc_id", text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and cut them into full windows and a remainder.

    One row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked for, ``ids``.  A null
    or empty text is the end id alone.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
              "start long, length long, ids_crc32 long, doc_tokens long" + (", ids array<int>" if keep_ids else ""))
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(vocabulary_path)
        for batch in batches:
            for first, texts in text_blocks(batch, "text", BLOCK_CHARS):
                rows: list[tuple] = []
                for row, ids in enumerate(vocabulary.encode_all(texts), first):
                    ids += end
                    for at in range(0, len(ids), 4 * window):
                        piece = ids[at:at + 4 * window]
                        rows.append((row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
                of, start, length, crc, total, pieces = zip(*rows)
                columns = [batch.column("doc_id").take(pa.array(of, pa.int64())),
                           *[pa.array(values, pa.int64()) for values in (start, length, crc, total)]]
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
                if keep_ids:
                    columns.append(pa.array([np.frombuffer(p, dtype="<i4") for p in pieces], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return source.mapInArrow(cut, schema)


def pack(pieces: DataFrame, n_pieces: int, window: int = WINDOW, pieces_per_bin: int = PIECES_PER_BIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``window`` tokens.

    ``n_pieces`` (at least the number of rows) sets the number of bins.  Rows are
    dealt by their place in the input, not by a key, so repeated documents or ids
    cannot fill one bin.
    """
    bins = max(1, -(-n_pieces // pieces_per_bin))
    dealt = pieces.withColumn("bin", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(bins)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], kind="stable")
        numbers, offsets = best_fit_decreasing(rows["length"].to_numpy(), window)
        return rows.assign(sequence_id=(rows["bin"].to_numpy() << 32) + numbers, offset=offsets).drop(columns="bin")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("bin").applyInPandas(fill, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_path: str, window: int = WINDOW, keep_ids: bool = False,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all texts of ``docs`` into sequences of at most ``window`` tokens.

    One row per piece with its place in its document and in its sequence.  An
    empty table gives no rows; repeated rows are packed each on their own; other
    columns are ignored.  A sequence whose tokens come to a power of two may stay
    at that length; any other is padded to ``window``.
    """
    pieces = token_pieces(docs, vocabulary_path, window, id_column=id_column, text_column=text_column,
                          keep_ids=keep_ids)
    # A token takes a byte at least, so there are no more full windows than this.
    windows = F.floor(F.octet_length(text_column) / window)
    n_docs, n_windows = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(windows), F.lit(0))).first()
    return pack(pieces, n_docs + n_windows, window)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens packed into windows of 2048."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
