"""Katz backoff language model: counting, smoothing and scoring of all texts in one job.

The model gives a word after a history of words ``d(c) * c(history, word) / c(history)``
if training texts hold that n-gram, with Good-Turing discounts ``d`` for counts up to
five, and otherwise falls back to the history without its first word, times the
history's backoff weight; after no word at all, to the word's own probability.  The
weight hands out exactly the probability that the discounts took away, over exactly
the words not seen after that history.  A word no training text holds takes the
probability kept for unseen words.  Histories do not reach beyond the start of a text.

Texts are packed into chunks of bounded size where they are read.  A chunk asks for the counts of its own
distinct words, then of its own distinct pairs, and so on up to the longest n-grams; the count tables are partitioned by
hash, and each partition answers every chunk with numbers in the order asked.  So no
table is ever broadcast or collected, only distinct n-grams travel, and what is
gathered grows with the corpus.  The partitions that count words also rank them,
frequent ones first, so that the words of longer n-grams travel as small numbers.  The partitions take turns, so that the n-grams of
all are never on disk together.  Histories seen very often are spread over several
partitions by the word that follows; what those know of such a history is summed for
all chunks, at most one entry per so many occurrences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.hashing import mix, text_slices, word_hashes
from ridelens.session import bound_text_batches, checkpoint_dir, dropping_shuffles

#: Text of a chunk; the work on one takes some twenty times as much memory.
CHUNK_BYTES = 8 << 20
#: Words of the longest n-grams.
ORDER = 3
#: Turns in which n-grams of three words or more are counted; only those of one turn are on disk at a time.
TURNS = 2
#: Counts of longer n-grams up to this one are discounted.
DISCOUNTED = 5
#: Occurrences of a history per partition of its followers.
HISTORY_SHARE = 1 << 22
_START, _END = np.uint64(1), np.uint64(2)
#: What a backoff weight needs to know of a history that is spread over partitions.
_SPREAD = np.dtype([("history", "<u8"), ("followers", "<f8"), ("classes", "<i8", DISCOUNTED)])
#: What a chunk gets to know of each of its words.
_WORD = np.dtype([("total", "<u8"), ("rank", "<u8")])


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    bits = len(values).bit_length()
    if values.dtype == np.int64 and len(values) and int(values.max()) < 1 << (63 - bits):
        # Small values are sorted together with where they stand, which is faster than sorting by reference.
        ordered = (values << bits) | np.arange(len(values))
        ordered.sort()
        order = ordered & ((1 << bits) - 1)
        ordered >>= bits
    else:
        order = np.argsort(values)
        ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), dtype=np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return ordered[new], place


def _bounds(partitions: int) -> np.ndarray:
    """The least word hash of each partition."""
    return np.array([(p << 64) // partitions for p in range(partitions)], dtype=np.uint64)


class _Chunk:
    """Tokens of some texts as places in lists of their distinct n-grams, first of single words.

    ``gram`` has the place of the n-gram that ends at each token, or -1 before the
    text is long enough, and ``keys`` the hash of each n-gram, worked out when asked for.
    """

    def __init__(self, rows: pa.Table):
        texts = rows.column("text").combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
        parts = [word_hashes(texts.slice(a, b - a)) for a, b in text_slices(texts)]
        words = np.concatenate([p[0] for p in parts]) if parts else np.zeros(0, dtype=np.uint64)
        counts = np.concatenate([p[1] for p in parts]) if parts else np.zeros(0, dtype=np.int64)
        # Two marks per text, so that each is a stretch of one sequence: start, words, end.
        ends = np.cumsum(counts)
        tokens = np.insert(words, ends, _END)
        self.sizes = counts + 1
        begins = np.cumsum(self.sizes) - self.sizes
        tokens = np.insert(tokens, begins, _START)
        self.words, self.word = _numbered(tokens)
        self._keys, self.gram = self.words, self.word
        self.learned = np.repeat(rows.column("learns").to_numpy().astype(bool), self.sizes + 1)
        self.counts = np.bincount(self.word[self.learned], minlength=len(self.words))
        self.is_word = tokens != _START

    def number_words(self, ranks: np.ndarray, partitions: int) -> None:
        """Tell words apart by numbers for the whole corpus, from their ``ranks`` in their partitions, not by hashes."""
        part = np.searchsorted(_bounds(partitions), self.words, side="right") - 1
        self.numbers = ranks * np.uint64(partitions) + part.astype(np.uint64)
        self.words = self._keys = mix(self.numbers)

    @property
    def keys(self) -> np.ndarray:
        if self._keys is None:
            self._keys = mix(self.histories[self.first] * np.uint64(3)) + self.words[self.second]
        return self._keys

    def lengthen(self, totals: np.ndarray, partitions: int, history_share: int, turn: int = 0, turns: int = 1) -> None:
        """Go on to n-grams of one more word, listed by partition, history and word.

        ``totals`` has the count of each n-gram so far; these become the histories.
        Histories that only partitions of other turns hold are left out.
        """
        size, keys = len(self.words), self.keys
        ends = np.flatnonzero(self.is_word[1:] & (self.gram[:-1] >= 0)) + 1
        home = (mix(keys) % np.uint64(partitions)).astype(np.uint16 if partitions <= 1 << 16 else np.int64)
        spread = (1 + totals // history_share).astype(np.uint64)
        if turns > 1:
            ends = ends[((home % turns == turn) | (spread > 1))[self.gram[ends - 1]]]
        key = self.gram[ends - 1].astype(np.int64) * size + self.word[ends]
        distinct, at = _numbered(key)
        del key
        counts = np.bincount(at[self.learned[ends]], minlength=len(distinct))
        first, second = (distinct // size).astype(np.int32), (distinct % size).astype(np.int32)
        del distinct
        # Small numbers sort fastest.
        owner = home[first]
        wide = np.flatnonzero((spread > 1)[first])
        owner[wide] = mix(keys[first[wide]] + self.words[second[wide]] % spread[first[wide]]) % np.uint64(partitions)
        order = np.argsort(owner, kind="stable")
        self.owner, self.first, self.second, self.counts = (a[order] for a in (owner, first, second, counts))
        del owner, first, second, counts
        rank = np.empty(len(order), dtype=np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        at = rank[at]
        # The same words without the first.
        self.shorter = np.empty(len(order), dtype=np.int32)
        self.shorter[at] = self.gram[ends]
        self.gram = np.full(len(self.word), -1, dtype=np.int32)
        self.gram[ends] = at
        self.histories, self._keys = keys, None
        # Each history begins a group within its partition.
        self.group_start = np.ones(len(order), dtype=bool)
        self.group_start[1:] = (self.owner[1:] != self.owner[:-1]) | (self.first[1:] != self.first[:-1])


def _binary(values: np.ndarray, kind: str) -> bytes:
    return values.astype(kind).tobytes()


def _small(values: np.ndarray, kind: str | np.dtype) -> bytes:
    """Numbers, which are mostly tiny, compressed: the lowest bytes of all, then the next ones, up to the highest in use."""
    values = values.astype(kind)
    size = values.dtype.itemsize
    used = max(1, -(-int(values.max(initial=0)).bit_length() // 8)) if values.dtype.kind == "u" else size
    # Such bytes hold runs but no longer repeats worth a search.
    runs = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return bytes([used]) + runs.compress(values.view("u1").reshape(-1, size)[:, :used].T.tobytes()) + runs.flush()


def _restored(block: bytes, kind: str | np.dtype) -> np.ndarray:
    """The numbers that ``_small`` compressed."""
    by_place = np.frombuffer(zlib.decompress(block[1:]), dtype="u1").reshape(block[0], -1)
    values = np.zeros((by_place.shape[1], np.dtype(kind).itemsize), dtype="u1")
    values[:, :block[0]] = by_place.T
    return values.reshape(-1).view(kind)


def _joined(answers: pa.Table, column: str, kind: str | np.dtype) -> np.ndarray:
    """Answers of all partitions to one chunk, in the order of the partitions."""
    rows = sorted(zip(answers.column("part").to_pylist(), answers.column(column).to_pylist()))
    return np.concatenate([np.zeros(0, dtype=kind), *(_restored(value, kind) for _, value in rows)])


def _pack(rows: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(pa.Table.from_batches(rows).combine_chunks())
    return sink.getvalue().to_pybytes()


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Runs of the partition's rows with about ``chunk_bytes`` of text (more only if one text is longer), numbered."""
    number = TaskContext.get().partitionId() << 32
    rows, size = [], 0
    for batch in batches:
        for start, end in text_slices(batch.column("text"), max(chunk_bytes // 8, 1)):
            piece = batch.slice(start, end - start)
            more = pc.sum(pc.binary_length(piece.column("text"))).as_py() + len(piece)
            if rows and size + more > chunk_bytes:
                yield number, _pack(rows)
                number, rows, size = number + 1, [], 0
            rows.append(piece)
            size += more
    if rows:
        yield number, _pack(rows)


def _unpack(chunk: pa.Table) -> pa.Table:
    return pa.ipc.open_stream(chunk.column("rows")[0].as_py()).read_all()


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


_WORDS_ASKED = pa.schema([("asker", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
_LONGER_ASKED = pa.schema([*_WORDS_ASKED, ("heads", pa.binary()), ("spread", pa.binary()), ("sizes", pa.binary()),
                           ("shorter", pa.binary())])
_WORDS_ANSWERED = pa.schema([("asker", pa.int64()), ("part", pa.int64()), ("totals", pa.binary()),
                             ("tokens", pa.int64()), ("types", pa.int64()), ("singles", pa.int64())])
_LONGER_ANSWERED = pa.schema([("asker", pa.int64()), ("part", pa.int64()), ("totals", pa.binary()), ("rare", pa.binary()),
                              ("followers", pa.binary()), ("classes", pa.binary()), ("spread", pa.binary()),
                              *[(f"n{r}", pa.int64()) for r in range(1, DISCOUNTED + 2)]])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key its total count; and, per distinct key, one place that holds it and the total."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    number = np.cumsum(new) - 1
    sums = np.bincount(number, weights=counts[order]).astype(np.int64)
    totals = np.empty(len(keys), dtype=np.int64)
    totals[order] = sums[number]
    return totals, order[new], sums


def _ask_words(asker: int, chunk: _Chunk, partitions: int) -> pa.Table:
    cuts = np.append(np.searchsorted(chunk.words, _bounds(partitions)), len(chunk.words))
    return _table([(asker, p, _binary(chunk.words[a:b], "<u8"), _small(chunk.counts[a:b], "<u4"))
                   for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a], _WORDS_ASKED)


def _answer_words(asked: pa.Table) -> pa.Table:
    blocks = [np.frombuffer(b, dtype="<u8") for b in asked.column("keys").to_pylist()]
    counts = np.concatenate([_restored(b, "<u4") for b in asked.column("counts").to_pylist()])
    distinct, place = _numbered(np.concatenate(blocks))
    sums = np.bincount(place, weights=counts).astype(np.int64)
    real = (distinct != _START) & (sums > 0)
    facts = int(sums[real].sum()), int(real.sum()), int((sums[real] == 1).sum())
    ends = np.cumsum([len(b) for b in blocks])
    askers, part = asked.column("asker").to_pylist(), asked.column("part")[0].as_py()
    known = np.zeros(len(distinct), dtype=_WORD)
    known["total"] = sums
    known["rank"][np.argsort(-sums, kind="stable")] = np.arange(1, len(distinct) + 1)
    return _table([(asker, part, _small(known[place[end - len(block):end]], _WORD), *(facts if not i else (0, 0, 0)))
                   for i, (asker, block, end) in enumerate(zip(askers, blocks, ends.tolist()))], _WORDS_ANSWERED)


def _ask_longer(packed: pa.Table, found: pa.Table, facts: list[dict], partitions: int, history_share: int,
                turn: int = 0, turns: int = 1) -> pa.Table:
    """Ask the partitions whose ``turn`` it is for n-grams of one more word than ``facts`` has lengths."""
    chunk, asker = _Chunk(_unpack(packed)), packed.column("chunk")[0].as_py()
    for totals in _totals(chunk, found, len(facts), partitions, history_share):
        pass
    chunk.lengthen(totals, partitions, history_share, turn, turns)
    cuts = np.searchsorted(chunk.owner, np.arange(partitions + 1))
    out = []
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a and part % turns == turn:
            heads = np.flatnonzero(chunk.group_start[a:b])
            history = chunk.first[a:b][heads]
            out.append((asker, part, _small(chunk.numbers[chunk.second[a:b]], "<u8"), _small(chunk.counts[a:b], "<u4"),
                        _binary(chunk.histories[history], "<u8"), _small(totals[history] >= history_share, "u1"),
                        _small(np.diff(np.append(heads, b - a)), "<u4"),
                        _small(totals[chunk.shorter[a:b]], "<u8")))
    return _table(out, _LONGER_ASKED)


def _answer_longer(asked: pa.Table, discounts: np.ndarray = np.ones(DISCOUNTED)) -> pa.Table:
    """Answer all chunks; ``discounts`` are those of n-grams of one word less."""
    def whole(column: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        read = np.frombuffer if column == "heads" else _restored
        blocks = [read(b, kind) for b in asked.column(column).to_pylist()]
        return np.concatenate(blocks), np.cumsum([len(b) for b in blocks])

    words, pair_ends = whole("keys", "<u8")
    heads, head_ends = whole("heads", "<u8")
    sizes = whole("sizes", "<u4")[0]
    history = np.repeat(heads, sizes)
    totals, sample, sums = _summed(mix(history * np.uint64(3)) + mix(words), whole("counts", "<u4")[0])
    seen = sums > 0
    sample, sums = sample[seen], sums[seen]
    # What the backoff weight needs to know about each history: its followers' discounted counts after the
    # shorter history, which are in proportion to their probabilities there, and how many of them are rare.
    distinct, mine = _numbered(heads)
    owner = np.repeat(mine, sizes)[sample]
    followers = np.bincount(owner, weights=_discounted(whole("shorter", "<u8")[0][sample], discounts), minlength=len(distinct))
    classes = np.stack([np.bincount(owner[sums == r], minlength=len(distinct)) for r in range(1, DISCOUNTED + 1)], axis=1)
    shared = np.unique(mine[whole("spread", "u1")[0] > 0])
    spread = np.zeros(len(shared), dtype=_SPREAD)
    spread["history"], spread["followers"], spread["classes"] = distinct[shared], followers[shared], classes[shared]
    facts = [int((sums == r).sum()) for r in range(1, DISCOUNTED + 2)]
    # Only a chunk with an n-gram that no training text holds needs the weight of its history.
    wanted = np.logical_or.reduceat(totals == 0, np.cumsum(sizes, dtype=np.int64) - sizes)
    askers, part = asked.column("asker").to_pylist(), asked.column("part")[0].as_py()
    out, pair_start, head_start = [], 0, 0
    for i, (asker, pair_end, head_end) in enumerate(zip(askers, pair_ends.tolist(), head_ends.tolist())):
        own = mine[head_start:head_end]
        weighed = own[wanted[head_start:head_end]]
        out.append((asker, part, _small(totals[pair_start:pair_end], "<u8"), _small(classes[own].any(axis=1), "u1"),
                    _small(followers[weighed], "<f8"), _small(classes[weighed], "<u4"), b"" if i else spread.tobytes(), *(facts if not i else [0] * len(facts))))
        pair_start, head_start = pair_end, head_end
    return _table(out, _LONGER_ANSWERED)


def _spread_histories(parts: list[bytes]) -> np.ndarray:
    """One entry per history, in order, from those of all partitions."""
    entries = np.frombuffer(b"".join(parts), dtype=_SPREAD)
    histories, at = np.unique(entries["history"], return_inverse=True)
    out = np.zeros(len(histories), dtype=_SPREAD)
    out["history"] = histories
    np.add.at(out["followers"], at, entries["followers"])
    np.add.at(out["classes"], at, entries["classes"])
    return out


def good_turing_discounts(n: list[int]) -> np.ndarray:
    """Katz's discounts for counts 1 to ``DISCOUNTED`` from ``n``, the number of n-grams of each count.

    Where counts are too sparse for a discount between 0 and 1, half an occurrence is taken off.
    """
    k = DISCOUNTED
    common = (k + 1) * n[k] / n[0] if n[0] else 1.0
    out = []
    for r in range(1, k + 1):
        ratio = (r + 1) * n[r] / (r * n[r - 1]) if n[r - 1] else 0.0
        discount = (ratio - common) / (1 - common) if common != 1 else 0.0
        out.append(discount if 0 < discount < 1 else (r - 0.5) / r)
    return np.array(out)


def _discounted(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * np.where(counts <= DISCOUNTED, discounts[np.clip(counts, 1, DISCOUNTED).astype(np.int64) - 1], 1.0)


def _discounts(known: dict) -> np.ndarray:
    return good_turing_discounts([known[f"n{r}"] for r in range(1, DISCOUNTED + 2)])


def _totals(chunk: _Chunk, found: pa.Table, lengths: int, partitions: int, history_share: int) -> Iterator[np.ndarray]:
    """Count of each n-gram of the chunk, for one length after the other."""
    words = _joined(found.filter(pc.equal(found.column("length"), 1)), "totals", _WORD)
    chunk.number_words(words["rank"], partitions)
    totals = words["total"].astype(np.int64)
    yield totals
    for length in range(2, lengths + 1):
        chunk.lengthen(totals, partitions, history_share)
        totals = _joined(found.filter(pc.equal(found.column("length"), length)), "totals", "<u8").astype(np.int64)
        yield totals


def _climb(chunk: _Chunk, found: pa.Table, facts: list[dict], partitions: int,
           history_share: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count and probability of each n-gram of the chunk, for one length after the other that ``facts`` has."""
    counted = _totals(chunk, found, len(facts), partitions, history_share)
    totals, n = next(counted), facts[0]["tokens"]
    unseen = max(facts[0]["singles"], 1) / (n + 1) if n else 1.0
    probability = np.where(totals > 0, totals / max(n, 1) * (1 - unseen), unseen)
    # What one occurrence adds to a word's probability after each history without its first word.
    share = np.full(len(totals), (1 - unseen) / max(n, 1))
    yield totals, probability
    for length, (known, count) in enumerate(zip(facts[1:], counted), 2):
        answers = found.filter(pc.equal(found.column("length"), length))
        probability, after = _backed_off(chunk, answers, known, totals, count, probability[chunk.shorter], share)
        totals, share = count, after[chunk.shorter]
        yield totals, probability


def _backed_off(chunk: _Chunk, answers: pa.Table, known: dict, totals: np.ndarray, count: np.ndarray,
                shorter: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each n-gram's last word from its ``count``, its history's and that after the ``shorter`` history.

    Also what one occurrence adds to it after each history; ``share`` has the same for the shorter histories.
    """
    discounts = _discounts(known)
    lost = np.arange(1, DISCOUNTED + 1) * (1 - discounts)
    starts = np.flatnonzero(chunk.group_start)
    heads = chunk.first[starts]
    weighed = heads[np.logical_or.reduceat(count == 0, starts)] if len(starts) else heads
    rare = np.zeros(len(totals), dtype=bool)
    rare[heads] = _joined(answers, "rare", "u1") > 0
    followers, taken = np.zeros(len(totals)), np.zeros(len(totals))
    followers[weighed] = _joined(answers, "followers", "<f8")
    taken[weighed] = _joined(answers, "classes", "<u4").reshape(-1, DISCOUNTED) @ lost
    # This chunk may not have asked every partition that holds followers of a frequent history.
    spread = known["spread"]
    if len(spread):
        _, here, there = np.intersect1d(chunk.histories, spread["history"], return_indices=True)
        followers[here], taken[here] = spread["followers"][there], spread["classes"][there] @ lost
        rare[here] = taken[here] > 0
    # A history without rare followers gives up one occurrence in all.
    kept = np.where(rare, 1.0, totals / (totals + 1.0))
    left = np.where(rare, taken / np.maximum(totals, 1), 1 / (totals + 1.0))
    weight = np.where(totals > 0, left / (1 - followers * share), 1.0)
    after = kept / np.maximum(totals, 1)
    return np.where(count > 0, _discounted(count, discounts) * after[chunk.first], weight[chunk.first] * shorter), after


def _score(rows: pa.Table, found: pa.Table, facts: list[dict], partitions: int, history_share: int) -> dict[str, np.ndarray]:
    """Scores of the texts of one chunk from the counts it got back."""
    chunk = _Chunk(rows)
    score, word_totals = np.zeros(len(chunk.word)), None
    starts = np.flatnonzero(~chunk.is_word)
    for length, (totals, probability) in enumerate(_climb(chunk, found, facts, partitions, history_share), 1):
        word_totals = totals if word_totals is None else word_totals
        # The longest n-gram that the text has room for decides; only a text's first words have shorter ones.
        there = np.flatnonzero(chunk.gram >= 0) if length == len(facts) else starts[chunk.sizes >= length - 1] + length - 1
        score[there] = np.log10(probability[chunk.gram[there]])
    begins, word = np.cumsum(chunk.sizes) - chunk.sizes, chunk.word[chunk.is_word]
    base = np.log10((word_totals + 1) / (facts[0]["tokens"] + facts[0]["types"] + 1))[word]
    return {"n_tokens": chunk.sizes, "n_known": np.add.reduceat((word_totals > 0)[word], begins, dtype=np.int64),
            "base_score": np.add.reduceat(base, begins), "score": np.add.reduceat(score[chunk.is_word], begins)}


def _summary(answers: DataFrame, names: list[str]) -> dict:
    return {name: value or 0 for name, value in answers.agg(*[F.sum(c).alias(c) for c in names]).first().asDict().items()}


def _written_by(rows: DataFrame, key: str, partitions: int) -> DataFrame:
    """``rows`` written in ``partitions`` by ``key``, so that grouping by it shuffles them no more.

    Spark knows how written rows are partitioned only if their plan was not adaptive.
    """
    spark, adaptive = rows.sparkSession, "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")
    try:
        with dropping_shuffles(spark):
            return rows.repartition(partitions, key).sortWithinPartitions(key).checkpoint()
    finally:
        spark.conf.set(adaptive, before)


def score_texts(docs: DataFrame, learns: Column, chunk_bytes: int = CHUNK_BYTES,
                history_share: int = HISTORY_SHARE, order: int = ORDER) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``learns`` holds, and score every row.

    Each word is scored from up to ``order - 1`` words before it.  Returns
    ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training texts hold), ``train_tokens``, ``base_score`` (log10
    probability under add-one word counts) and ``score`` (under the backoff model).

    A null or empty text is its end alone.  Repeated rows are counted and scored
    each.  Without any training row every probability is one.

    ``docs`` is read twice.
    """
    checkpoint_dir(docs.sparkSession)
    bound_text_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(1)).alias("bytes")).first()["bytes"] or 0
    partitions = int(max(1, -(-size // chunk_bytes)))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in _chunks(batches, chunk_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([rows], pa.binary())],
                                             names=["chunk", "rows"])

    def ask_words(chunk: pa.Table) -> pa.Table:
        return _ask_words(chunk.column("chunk")[0].as_py(), _Chunk(_unpack(chunk)), partitions)

    # A task gets about two chunks, one after the other, so that few tasks go without.
    tasks = -(-partitions // 2)
    packed = _written_by(docs.mapInArrow(pack, "chunk long, rows binary"), "chunk", tasks)
    asked = packed.groupBy("chunk").applyInArrow(ask_words, _ddl(_WORDS_ASKED))
    words = _written_by(asked.groupBy("part").applyInArrow(_answer_words, _ddl(_WORDS_ANSWERED)), "asker", tasks)
    facts = [_summary(words, ["tokens", "types", "singles"])]
    details = ["rare", "followers", "classes"]
    found = words.select(F.lit(1).alias("length"), "asker", "part", "totals",
                         *[F.lit(None).cast("binary").alias(c) for c in details])
    for length in range(2, order + 1):
        answers, turns = [], min(TURNS, partitions) if length > 2 else 1
        answer = _answering(_discounts(facts[-1]) if length > 2 else np.ones(DISCOUNTED))
        counts = found.select("length", "asker", "part", "totals")
        for turn in range(turns):
            asked = (packed.groupBy("chunk").cogroup(counts.groupBy("asker"))
                     .applyInArrow(_asking(list(facts), partitions, history_share, turn, turns), _ddl(_LONGER_ASKED)))
            answers.append(_written_by(asked.groupBy("part").applyInArrow(answer, _ddl(_LONGER_ANSWERED)), "asker", tasks))
        longer = reduce(DataFrame.unionByName, answers)
        spread = longer.where(F.octet_length("spread") > 0).select("spread").collect()
        facts.append(_summary(longer, [f"n{r}" for r in range(1, DISCOUNTED + 2)])
                     | {"spread": _spread_histories([bytes(row[0]) for row in spread])})
        found = found.unionByName(longer.select(F.lit(length).alias("length"), "asker", "part", "totals", *details))

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        rows = _unpack(chunk)
        scores = _score(rows, answers, facts, partitions, history_share)
        return pa.table({"doc_id": rows.column("doc_id"), "learned": rows.column("learns"), "n_tokens": scores["n_tokens"],
                         "n_known": scores["n_known"],
                         "train_tokens": np.full(len(rows), facts[0]["tokens"], dtype=np.int64),
                         "base_score": scores["base_score"], "score": scores["score"]})

    return packed.groupBy("chunk").cogroup(found.groupBy("asker")).applyInArrow(
        score, f"doc_id {id_type}, learned boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")


def _asking(facts: list[dict], partitions: int, history_share: int, turn: int, turns: int):
    return lambda rows, found: _ask_longer(rows, found, facts, partitions, history_share, turn, turns)


def _answering(discounts: np.ndarray):
    return lambda asked: _answer_longer(asked, discounts)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from six of seven parts of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    return score_texts(docs, part != 2).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
