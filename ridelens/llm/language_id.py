"""Language identification with a linear-chain conditional random field over words.

Each word of a text carries a language label.  Its evidence comes from prefixes,
suffixes, character n-grams and, for words seen often enough, the word itself;
learned transitions make neighbouring words agree unless the evidence says that
the text switched language.  Forward-backward gives every word a probability per
language; a text's language is the one with the largest share of its words.

The model is fitted on a bounded sample of labelled texts, spliced into
code-switched training sequences.  Prediction is one pass over all texts where
they lie, without a shuffle: the evidence of a distinct word is worked out once
per Python worker, and the recursions run for many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.words import WordCache, release_kept, text_blocks
from ridelens.session import bound_text_batches

UNDETERMINED = "und"
#: Expected number of labelled texts per language in the training sample, and the words read from each.
TEXTS_PER_LANGUAGE = 400
WORDS_PER_TEXT = 100
BUCKETS = 1 << 16
_PRIMES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)


def word_features(words: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, end to end, and where each word's features begin.

    Words are lower-cased and put between ``^`` and ``$``; n-grams of 1 to 4
    characters that touch either mark are the prefixes and suffixes, those of
    the whole marked word serve as its lexicon entry.
    """
    marked = [f"^{word.lower()}$" for word in words]
    lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    begins = np.cumsum(lengths) - lengths
    left = np.repeat(begins + lengths, lengths) - np.arange(len(points))
    columns = []
    gram = np.zeros(len(points), dtype=np.uint64)
    for n in range(4):
        gram[:len(points) - n] = gram[:len(points) - n] * _PRIMES[0] + (points[n:] + np.uint64(1)) * _PRIMES[n]
        slot = ((gram ^ (gram >> np.uint64(29))) * _PRIMES[1] >> np.uint64(40)) % np.uint64(buckets)
        columns.append(np.where(left > n, slot.astype(np.int64), -1))
    spread = np.cumsum((points + np.uint64(7)) * np.power(_PRIMES[2], (np.arange(len(points)) -
                       np.repeat(begins, lengths)).astype(np.uint64)))
    whole = np.diff(np.concatenate((np.zeros(1, dtype=np.uint64), spread[begins + lengths - 1])))
    lexicon = np.full(len(points), -1, dtype=np.int64)
    lexicon[begins] = ((whole ^ (whole >> np.uint64(31))) * _PRIMES[3] >> np.uint64(40)).astype(np.int64) % buckets
    table = np.stack([*columns, lexicon], axis=1)
    used = table >= 0
    per_word = np.add.reduceat(used.sum(axis=1), begins)
    return table[used], np.cumsum(per_word) - per_word


@dataclass
class LanguageModel:
    """Fitted weights: feature by language, and potentials of transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    cache: WordCache = field(init=False, repr=False, compare=False)

    def __post_init__(self) -> None:
        self.cache = WordCache(lambda words: [row.tobytes() for row in self.evidence(words)], max_words=200_000)

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "transitions": self.transitions}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.__post_init__()

    def evidence(self, words: list[str]) -> np.ndarray:
        """Log-potential of every language for each word."""
        features, begins = word_features(words, len(self.weights))
        return np.add.reduceat(self.weights[features], begins, axis=0)

    def shares(self, texts: list[list[str]]) -> np.ndarray:
        """Expected share of each language among the words of every text (no text may be empty)."""
        lengths = np.array([len(t) for t in texts])
        evidence = b"".join(self.cache.values([word for text in texts for word in text]))
        rows = np.frombuffer(evidence, dtype=np.float32).reshape(-1, len(self.languages))
        marginals = word_marginals(rows, lengths, self.transitions)
        begins = np.cumsum(lengths) - lengths
        return np.add.reduceat(marginals, begins, axis=0) / lengths[:, None]


def word_marginals(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                   pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over sequences lying end to end; all sequences advance together, longest first.

    The expected number of each pair of neighbouring labels is added to ``pairs``, if given.
    """
    potential = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    sizes = lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    forward = np.empty_like(potential)
    state = None
    for step, n in enumerate(active.tolist()):
        at = begins[:n] + step
        state = potential[at] if state is None else (state[:n] @ transitions) * potential[at]
        state = state / state.sum(axis=1, keepdims=True)
        forward[at] = state
    n_languages = potential.shape[1]
    back = np.ones((len(sizes), n_languages))
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begins[:n] + step
        ahead = back[:n]
        if pairs is not None and step:
            before, after = forward[at - 1], potential[at] * ahead
            total = np.sum((before @ transitions) * after, axis=1, keepdims=True)
            pairs += (before / total).T @ after * transitions
        joint = forward[at] * ahead
        forward[at] = joint / joint.sum(axis=1, keepdims=True)
        message = (potential[at] * ahead) @ transitions.T
        back[:n] = message / message.sum(axis=1, keepdims=True)
    return forward


def likelihood_gradient(evidence: np.ndarray, labels: np.ndarray, sizes: np.ndarray,
                        potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the log-likelihood of ``labels`` by each word's evidence and by each transition's log-potential."""
    k = len(potentials)
    inner = np.ones(len(labels), dtype=bool)
    inner[np.cumsum(sizes) - sizes] = False
    at = np.flatnonzero(inner)
    observed, expected = np.zeros((k, k)), np.zeros((k, k))
    np.add.at(observed, (labels[at - 1], labels[at]), 1.0)
    marginals = word_marginals(evidence, sizes, np.exp(potentials), expected)
    return np.eye(k)[labels] - marginals, observed - expected


def fit_model(samples: list[tuple[str, str]], languages: list[str], rounds: int = 30,
              rate: float = 0.2, decay: float = 1e-4, seed: int = 5) -> LanguageModel:
    """Fit features and transitions together, by gradient steps on the likelihood of spliced training sequences.

    ``samples`` are (text, language) pairs.  Each text is cut into stretches and
    stretches of different texts are chained, so transitions are learned from
    switches as well as from steady text.
    """
    random = np.random.default_rng(seed)
    number = {language: i for i, language in enumerate(languages)}
    stretches = []
    for text, language in samples:
        words = text.split()
        at = 0
        while at < len(words):
            size = int(random.integers(5, 60))
            stretches.append((words[at:at + size], number[language]))
            at += size
    random.shuffle(stretches)
    words = [word for stretch, _ in stretches for word in stretch]
    labels = np.repeat([label for _, label in stretches], [len(stretch) for stretch, _ in stretches])
    sizes = np.array([sum(len(s) for s, _ in stretches[i:i + 3]) for i in range(0, len(stretches), 3)])
    distinct = sorted(set(words))
    index = {word: i for i, word in enumerate(distinct)}
    of_word = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=len(words))
    features, begins = word_features(distinct)
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(begins, len(features))))
    k = len(languages)
    weights, moment = np.zeros((BUCKETS, k)), np.zeros((BUCKETS, k))
    potentials, potentials_moment = np.zeros((k, k)), np.zeros((k, k))
    for _ in range(rounds):
        evidence = np.add.reduceat(weights[features], begins, axis=0)
        error, steps = likelihood_gradient(evidence[of_word], labels, sizes, potentials)
        gradient = np.empty((BUCKETS, k))
        for column in range(k):
            by_word = np.bincount(of_word, weights=error[:, column], minlength=len(distinct))
            gradient[:, column] = np.bincount(features, weights=by_word[owner], minlength=BUCKETS)
        gradient = gradient / len(words) - decay * weights
        moment += gradient ** 2
        weights += rate * gradient / (np.sqrt(moment) + 1e-12)
        steps = steps / len(words) - decay * potentials
        potentials_moment += steps ** 2
        potentials += rate * steps / (np.sqrt(potentials_moment) + 1e-12)
    transitions = np.exp(potentials)
    return LanguageModel(languages, weights.astype(np.float32), transitions)


def held_out(id_column: Column, folds: int = 4, fold: int = 2) -> Column:
    """True for rows left out of training: CRC-32 of the id as text, modulo ``folds``, is ``fold``."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit("")).cast("binary")) % folds == fold


def training_sample(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                    words_per_text: int = WORDS_PER_TEXT, seed: int = 5) -> list[tuple[str, str]]:
    """About ``texts_per_language`` rows of each label, a stretch of words from each.

    ``docs`` has the columns doc_id, text and lang.  Rows and stretches are chosen by
    a hash of id and text, so the sample does not depend on how the rows are laid out.
    Repeated rows count once.  The counts per label cover all rows; only the sample,
    bounded by the two parameters, reaches the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return []
    share = F.lit(0.0)
    for language, count in sorted(sizes.items()):
        share = F.when(F.col("lang") == language, F.lit(min(1.0, texts_per_language / count))).otherwise(share)
    words = F.split("text", r"\s+")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = F.pmod(F.xxhash64("draw"), F.greatest(F.lit(1), F.size("words") - words_per_text + 1)).cast("int") + 1
    chosen = (labelled.where(F.pmod(draw, F.lit(1 << 30)) < share * (1 << 30))
              .select("lang", draw.alias("draw"), words.alias("words"))
              .select("lang", F.array_join(F.slice("words", start, words_per_text), " ").alias("text")).distinct())
    return sorted((row["text"], row["lang"]) for row in chosen.collect())


def label_languages(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (share of the text's words in that language) to every row.

    All columns of ``docs`` are kept; columns of those two names are replaced.
    A null text, a text without a letter, and any text when nothing could be
    learned are ``und`` with score 0.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    bound_text_batches(docs.sparkSession)
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    languages = [*(model.languages if model else []), UNDETERMINED]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            for start, texts in text_blocks(batch, text_column, max_chars=1_000_000):
                best = np.full(len(texts), len(languages) - 1)
                score = np.zeros(len(texts))
                lettered = [i for i, text in enumerate(texts) if model and _has_letter(text)]
                if lettered:
                    shares = model.shares([texts[i].split() for i in lettered])
                    best[lettered] = shares.argmax(axis=1)
                    score[lettered] = np.minimum(shares.max(axis=1), 1.0)
                names = pa.array([languages[i] for i in best.tolist()], pa.string())
                rows = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, names, pa.array(score)],
                                                 names=[*kept, "lang_pred", "score"])

    return source.mapInArrow(label, f"{schema}, lang_pred string, score double")


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def fit_on(docs: DataFrame) -> LanguageModel | None:
    """Fit a model on a bounded sample of ``docs`` (doc_id, text, lang); null if no row has a label."""
    samples = [(text, language) for text, language in training_sample(docs) if text.split()]
    if not samples:
        return None
    return fit_model(samples, sorted({language for _, language in samples}))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four parts of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = held_out(F.col("doc_id"))
    model = fit_on(docs.where(~out).select("doc_id", "text", "lang"))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", out.alias("held_out"), "lang_pred", "score")
