"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file.

Each text is encoded where it lies; no row leaves its partition and nothing is
shuffled.  Long texts are cut first, at places where the split pattern always
ends one match and starts the next, so their ids are those of the whole text
while memory stays that of one part.  Ids are decoded as raw bytes: a token may
hold half a character, so bytes are joined before anything reads them as text.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.tokenizer_files import tokenizer_path
from ridelens.llm.words import kept_by_worker, text_blocks

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text encoded at a time; a part is longer only where no white space ends it.
PART_CHARS = 1 << 16
#: White space as the split pattern knows it (Unicode's White_Space).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PART_END = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")
#: Runs the pattern would have to step back through one character at a time.
_LONG_SPACE = re.compile(f"[{_SPACE}]{{4096,}}")


class ByteEncoder:
    """Encodes and decodes whole texts by the ranks in one file."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("local ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.one_match = tiktoken.Encoding("one match", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def id_parts(self, text: str) -> Iterator[list[int]]:
        """Ids of ``text``, part by part."""
        at = 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 4096 else ():
            # Before a visible character the pattern leaves the run's last space for the next match.
            end = run.end() if run.end() == len(text) else run.end() - 1
            yield from self._short_parts(text, at, run.start())
            yield self.one_match.encode_ordinary(text[run.start():end])
            at = end
        yield from self._short_parts(text, at, len(text))

    def _short_parts(self, text: str, start: int, stop: int) -> Iterator[list[int]]:
        while stop - start > PART_CHARS:
            cut = _PART_END.search(text, start + PART_CHARS, stop)
            if cut is None:
                break
            yield self.encoding.encode_ordinary(text[start:cut.start()])
            start = cut.start()
        if start < stop:
            yield self.encoding.encode_ordinary(text[start:stop])

    def encode(self, text: str) -> list[int]:
        return [i for part in self.id_parts(text) for i in part]

    def decode(self, ids: list[int]) -> bytes:
        return self.encoding.decode_bytes(ids)


@kept_by_worker
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode_and_decode(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the id column as ``doc_id``, ``ids`` and ``decoded`` (bytes).  A null
    or empty text has no ids and decodes to no bytes.  Repeated rows give
    repeated results, a null id is kept, an empty table gives no rows, and other
    columns are ignored, whatever their names.  Names of special tokens inside a
    text are ordinary text.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        for batch in batches:
            for start, texts in text_blocks(batch, "text"):
                ids = [encoder.encode(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(map(encoder.decode, ids), pa.binary())], names=["doc_id", "ids", "decoded"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded binary")


def encoding_digests(docs: DataFrame, ranks_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """As :func:`encode_and_decode`, with the number of ids and SHA-256 digests in place of ids and bytes.

    ``ids_sha256`` is taken of the decimal ids joined by commas, ``decoded_sha256``
    of the decoded bytes; both grow part by part, so no text's ids are held whole.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(ranks_path)
        decimal = [str(i) for i in range(encoder.encoding.n_vocab)]
        for batch in batches:
            for start, texts in text_blocks(batch, "text"):
                rows = []
                for text in texts:
                    count, ids_hash, decoded_hash = 0, hashlib.sha256(), hashlib.sha256()
                    for ids in encoder.id_parts(text):
                        if count:
                            ids_hash.update(b",")
                        count += len(ids)
                        ids_hash.update(",".join([decimal[i] for i in ids]).encode())
                        decoded_hash.update(encoder.decode(ids))
                    rows.append((count, ids_hash.hexdigest(), decoded_hash.hexdigest()))
                counts, ids_digests, decoded_digests = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(counts, pa.int64()),
                     pa.array(ids_digests), pa.array(decoded_digests)],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of ids and round-tripped bytes for every document."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"),
                            tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
