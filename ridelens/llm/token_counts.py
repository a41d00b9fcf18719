"""Token counts under a unigram vocabulary, shared along a trie of words.

The distinct words of a batch form a trie: sorted words share the nodes of their
common prefixes.  The best segmentation of a prefix does not depend on what
follows it, so its forward score and token count are worked out once per trie
node, level by level for all words together, and the count at a word's last node
answers for every occurrence of that word.

A piece's log-probability is taken from its place in the vocabulary by Zipf's
law, ``-log(place)``, unless scores are given.  Counting needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tokenizer_files import tokenizer_path
from ridelens.llm.words import SPACE_MARK, WordCache, kept_by_worker, marked_words, text_blocks

_BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens of the best-scoring segmentation of words into ``scores``' pieces.

    A character without a piece of its own is spelled as its UTF-8 bytes, one
    token each, at ``UNKNOWN_PENALTY`` below the lowest score.  Of equally good
    segmentations the one whose last piece is shortest counts.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.pieces = []
        for length in range(1, self.longest + 1):
            pieces = [piece for piece in scores if len(piece) == length]
            points = np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32).reshape(len(pieces), length)
            key = np.zeros(len(pieces), dtype=np.uint64)
            for column in range(length):
                key = key * _BASE + _mixed(points[:, column])
            order = np.argsort(key)
            self.pieces.append((key[order], np.array([scores[p] for p in pieces], dtype=np.float64)[order]))
        self.powers = np.full(self.longest + 1, _BASE)
        self.powers[0] = 1
        self.powers = np.multiply.accumulate(self.powers)

    def counts(self, words: list[str]) -> list[int]:
        """Tokens of ``mark + word`` for each of the sorted, distinct ``words``."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
        points = np.frombuffer("".join(SPACE_MARK + word for word in words).encode("utf-32-le", "surrogatepass"),
                               dtype=np.uint32)
        begins = np.cumsum(lengths) - lengths
        result = np.zeros(len(words), dtype=np.int64)
        # One entry per word still open; words of one trie node are neighbours and share its number.
        word = np.arange(len(words))
        node = np.zeros(len(words), dtype=np.int64)
        zero = np.zeros(1)
        levels = [(node, np.zeros(1, dtype=np.uint64), zero, zero.astype(np.int64))]
        depth = 0
        while len(word):
            point = points[begins[word] + depth]
            fresh = np.ones(len(word), dtype=bool)
            fresh[1:] = (node[1:] != node[:-1]) | (point[1:] != point[:-1])
            node = np.cumsum(fresh) - 1
            depth += 1
            head = np.flatnonzero(fresh)
            char = point[head]
            parent = levels[-1][0][head]
            key = levels[-1][1][parent] * _BASE + _mixed(char)
            # Unless a piece does better, the last character stands alone as bytes.
            best = levels[-1][2][parent] + self.unknown
            tokens = levels[-1][3][parent] + 1 + (char > 0x7F) + (char > 0x7FF) + (char > 0xFFFF)
            for length in range(1, min(depth, self.longest) + 1):
                ancestors, keys, scores, counts = levels[-length]
                ancestor = ancestors[head]
                wanted = key - keys[ancestor] * self.powers[length]
                known, piece_scores = self.pieces[length - 1]
                if not len(known):
                    continue
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                score = np.where(known[at] == wanted, scores[ancestor] + piece_scores[at], -np.inf)
                better = score > best
                best = np.where(better, score, best)
                tokens = np.where(better, counts[ancestor] + 1, tokens)
            levels.append((node, key, best, tokens))
            levels = levels[-self.longest:]
            ended = lengths[word] == depth
            if ended.any():
                result[word[ended]] = tokens[node[ended]]
                word, node = word[~ended], node[~ended]
                levels = [(level[0][~ended], *level[1:]) for level in levels]
        return result.tolist()


def _mixed(points: np.ndarray) -> np.ndarray:
    """Spread code points over 64 bits, so that sums of their products do not meet."""
    value = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    value ^= value >> np.uint64(32)
    return value * np.uint64(0xD6E8FEB86659FD93)


def zipf_scores(vocabulary_path: str) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary from its place in it."""
    processor = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path)
    pieces = [processor.id_to_piece(i) for i in range(processor.vocab_size())
              if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
    return {piece: -float(np.log(place)) for place, piece in enumerate(pieces, 2)}


@kept_by_worker
def _cached_counts(vocabulary_path: str) -> WordCache:
    return WordCache(UnigramCounter(zipf_scores(vocabulary_path)).counts)


def count_tokens(docs: DataFrame, vocabulary_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Return the id column, ``n_words`` (space-led words) and ``n_tokens`` of every text.

    A null or empty text counts 0 of both.  Repeated rows give repeated results;
    a null id is kept; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cached_counts(vocabulary_path)
        for batch in batches:
            for start, texts in text_blocks(batch, "text"):
                words = [marked_words(text) for text in texts]
                counts = np.array(cache.values([word for text in words for word in text]), dtype=np.int64)
                ends = np.cumsum([len(text) for text in words])
                running = np.concatenate(([0], np.cumsum(counts)))
                n_words = np.diff(np.concatenate(([0], ends)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(n_words),
                     pa.array(running[ends] - running[ends - n_words])], names=["doc_id", "n_words", "n_tokens"])

    return source.mapInArrow(
        count, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
