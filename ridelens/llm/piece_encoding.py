"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The words of a batch lie end to end in flat numpy arrays, one symbol per
character.  A round finds the best-ranked adjacent pair of every word at once,
merges its leftmost occurrences in all words, and drops merged symbols and
finished words from the arrays.  Rounds end when no word has a pair left, so
their number follows the longest word, not the number of words.

Texts are cut where no vocabulary piece can reach across (before a run of
spaces), so a word's pieces do not depend on its neighbours and each distinct
word is encoded once per worker.  No row ever leaves its partition: the job has
no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tokenizer_files import tokenizer_path
from ridelens.llm.words import SPACE_MARK, WordCache, kept_by_worker, marked_words, text_blocks

_NO_PAIR = np.int32(2**31 - 1)
_MAX_CODE_POINT = 0x110000


class PieceModel:
    """Merge table, byte fallback and surfaces of a BPE model without text normalisation."""

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        size = processor.vocab_size()
        pieces = [processor.id_to_piece(i) for i in range(size)]
        scores = [processor.get_score(i) for i in range(size)]
        self.bytes_start = processor.piece_to_id("<0x00>")
        plain = [i for i in range(size)
                 if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        if any(SPACE_MARK in pieces[i].lstrip(SPACE_MARK) for i in plain):
            raise ValueError("pieces that span words are not supported")
        ids = {pieces[i]: i for i in plain}
        order = {score: rank for rank, score in enumerate(sorted({scores[i] for i in plain}, reverse=True))}
        self.rank = np.full(size, _NO_PAIR, dtype=np.int32)
        self.rank[plain] = [order[scores[i]] for i in plain]
        self.of_character = np.full(_MAX_CODE_POINT, -1, dtype=np.int32)
        keys, merged = [], []
        #: Pieces whose merge can bring about a pair that ranks no later than the merge itself.
        self.restarts = np.zeros(size, dtype=bool)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left * size + right)
                    merged.append(i)
                    for part in (left, right):
                        if self.rank[i] <= self.rank[part]:
                            self.restarts[part] = True
        by_key = np.argsort(keys, kind="stable")
        self.keys = np.asarray(keys, dtype=np.int64)[by_key]
        self.merged = np.asarray(merged, dtype=np.int32)[by_key]
        self.size = size
        self.id_text = [str(i) for i in range(size)]
        self.surface = [b"" if processor.is_control(i) else piece.replace(SPACE_MARK, " ").encode()
                        for i, piece in enumerate(pieces)]
        for byte in range(256):
            self.surface[self.bytes_start + byte] = bytes([byte])

    def pair_merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged piece and rank of each pair; rank ``_NO_PAIR`` where the pair is no piece."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        piece = np.where(found, self.merged[at], 0)
        return piece, np.where(found, self.rank[piece], _NO_PAIR)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``mark + word`` for every word, end to end, and the number of ids per word."""
        points = np.frombuffer("".join(SPACE_MARK + w for w in words).encode("utf-32-le", "surrogatepass"),
                               dtype=np.uint32).astype(np.int64)
        lengths = np.fromiter((len(w) + 1 for w in words), dtype=np.int64, count=len(words))
        # Characters outside the vocabulary keep their code point, as a negative symbol that merges with nothing.
        symbol = self.of_character[points]
        symbol = np.where(symbol >= 0, symbol, -1 - points).astype(np.int32)
        word = np.repeat(np.arange(len(words)), lengths)
        place = np.arange(len(symbol))
        last = np.zeros(len(symbol), dtype=bool)
        last[np.cumsum(lengths) - 1] = True
        piece = np.zeros(len(symbol), dtype=np.int32)
        rank = np.full(len(symbol), _NO_PAIR, dtype=np.int32)
        inner = np.flatnonzero(~last)
        piece[inner], rank[inner] = self.pair_merges(symbol[inner], symbol[inner + 1])
        done = []
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(starts, len(symbol)))
            best = np.minimum.reduceat(rank, starts)
            open_word = best < _NO_PAIR
            if not open_word.all():
                keep = np.repeat(open_word, sizes)
                done.append((place[~keep], word[~keep], symbol[~keep]))
                symbol, word, place, last, piece, rank = (
                    a[keep] for a in (symbol, word, place, last, piece, rank))
                if not len(symbol):
                    break
                best, sizes = best[open_word], sizes[open_word]
            at = np.flatnonzero(rank == np.repeat(best, sizes))
            first = np.concatenate(([True], word[at[1:]] != word[at[:-1]]))
            # Of touching occurrences take every other one from the left.
            new_run = first | np.concatenate(([True], at[1:] != at[:-1] + 1))
            position = np.arange(len(at))
            in_run = position - np.maximum.accumulate(np.where(new_run, position, 0))
            at = at[first | ((in_run % 2 == 0) & ~self.restarts[piece[at]]
                             & ~self.restarts[piece[at[np.maximum.accumulate(np.where(first, position, 0))]]])]
            symbol[at] = piece[at]
            last[at] = last[at + 1]
            keep = np.ones(len(symbol), dtype=bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            symbol, word, place, last, piece, rank = (a[keep] for a in (symbol, word, place, last, piece, rank))
            touched = np.concatenate((moved, moved[moved > 0] - 1))
            joined = ~last[touched]
            rank[touched[~joined]] = _NO_PAIR
            touched = touched[joined]
            piece[touched], rank[touched] = self.pair_merges(symbol[touched], symbol[touched + 1])
        if not done:
            return np.zeros(0, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        place, word, symbol = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(place)
        return self._with_bytes(symbol[order], word[order], len(words))

    def _with_bytes(self, symbol: np.ndarray, word: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Spell characters outside the vocabulary as the pieces of their UTF-8 bytes."""
        unknown = symbol < 0
        points = -1 - symbol[unknown].astype(np.int64)
        width = np.ones(len(symbol), dtype=np.int64)
        width[unknown] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        ids = np.repeat(symbol, width).astype(np.int64)
        spelled = points.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids[np.repeat(unknown, width)] = self.bytes_start + np.frombuffer(spelled, dtype=np.uint8).astype(np.int64)
        return ids, np.bincount(np.repeat(word, width), minlength=n_words)

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; the mark put in front of every text is taken off again."""
        return self.join_surfaces([self.surface[i] for i in ids])

    @staticmethod
    def join_surfaces(surfaces: list[bytes]) -> str:
        return b"".join(surfaces).removeprefix(b" ").decode("utf-8", "replace")

    def describe_words(self, words: list[str]) -> list[tuple[int, str, bytes]]:
        """Number of ids, comma-joined ids and decoded bytes of every word."""
        flat, counts = self.encode_words(words)
        flat = flat.tolist()
        texts = [self.id_text[i] for i in flat]
        surfaces = [self.surface[i] for i in flat]
        out, start = [], 0
        for count in counts.tolist():
            end = start + count
            out.append((count, ",".join(texts[start:end]), b"".join(surfaces[start:end])))
            start = end
        return out


@kept_by_worker
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


@kept_by_worker
def _described_words(path: str) -> WordCache:
    return WordCache(piece_model(path).describe_words)


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the id column, ``n_tokens``, ``ids`` (decimal ids joined by commas)
    and ``decoded``.  A null or empty text has no ids and decodes to the empty
    string.  Repeated rows give repeated results; a null id is kept; other
    columns are ignored, whatever their names.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids string, decoded string"
    return source.mapInArrow(lambda batches: _encoded(batches, model_path, digest=False), schema)


def encoding_digests(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """As :func:`encode_and_decode`, with SHA-256 digests in place of the ids and the decoded text."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = (f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
              "ids_sha256 string, decoded_sha256 string")
    return source.mapInArrow(lambda batches: _encoded(batches, model_path, digest=True), schema)


def _encoded(batches: Iterator[pa.RecordBatch], model_path: str, digest: bool) -> Iterator[pa.RecordBatch]:
    cache = _described_words(model_path)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] if digest else [
        "doc_id", "n_tokens", "ids", "decoded"]
    for batch in batches:
        for start, texts in text_blocks(batch, "text"):
            words = [marked_words(text) for text in texts]
            described = cache.values([word for text in words for word in text])
            counts, ids, decoded, at = [], [], [], 0
            for text in words:
                parts = described[at:at + len(text)]
                at += len(text)
                counts.append(sum(p[0] for p in parts))
                joined = ",".join([p[1] for p in parts])
                surface = PieceModel.join_surfaces([p[2] for p in parts])
                if digest:
                    joined = hashlib.sha256(joined.encode()).hexdigest()
                    surface = hashlib.sha256(surface.encode()).hexdigest()
                ids.append(joined)
                decoded.append(surface)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(texts)), pa.array(counts, pa.int64()),
                 pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=names)


def document_piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and round-tripped text for every document."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
