"""Splitting texts into space-led words and remembering a result per distinct word.

Texts repeat their words far more often than they invent new ones, so operators
that treat every word on its own work out each distinct word once per Python
worker and look the rest up.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import pyarrow as pa

SPACE_MARK = "▁"
#: Words worked out at a time: few enough for their arrays to stay in a processor's cache.
BATCH = 8192
_SPACE_RUN = re.compile(r" \s")
_MARKED_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*")
_WORD_START = re.compile(r" (?=\S)")
_kept: list[Callable] = []


def kept_by_worker(load: Callable) -> Callable:
    """Remember the last two results of ``load`` for the life of the Python worker, or until ``release_kept``."""
    remembered = lru_cache(maxsize=2)(load)
    _kept.append(remembered)
    return remembered


def release_kept() -> None:
    """Free what earlier work left in this Python worker.

    Spark hands its workers on from one query to the next, so vocabularies and the
    words remembered with them would otherwise lie beside work that has no use for them.
    """
    for remembered in _kept:
        remembered.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()


class WordCache:
    """Values of words, computed in batches and kept for the life of the worker.

    When the cache would pass ``max_words`` entries it keeps the words of the
    present call only, so memory stays bounded however many distinct words a
    corpus has; no word goes without its value.  Words over ``max_length``
    characters are dropped again after each call.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence], max_words: int = 600_000, max_length: int = 64):
        self.compute = compute
        self.max_words = max_words
        self.max_length = max_length
        self.known: dict[str, object] = {}

    def values(self, words: list[str]) -> list:
        found = list(map(self.known.get, words))
        missing = [i for i, value in enumerate(found) if value is None]
        if missing:
            new = sorted({words[i] for i in missing})
            fresh: dict[str, object] = {}
            for start in range(0, len(new), BATCH):
                batch = new[start:start + BATCH]
                fresh.update(zip(batch, self.compute(batch)))
            for i in missing:
                found[i] = fresh[words[i]]
            if len(self.known) + len(fresh) > self.max_words:
                self.known = dict(zip(words, found))
            self.known.update(fresh)
            for word in [word for word in new if len(word) > self.max_length]:
                del self.known[word]
        return found


def _plain(text: str) -> bool:
    """Whether single spaces are the only breaks between words and none leads or ends the text."""
    return not (text[0].isspace() or text[-1] == " " or SPACE_MARK in text or _SPACE_RUN.search(text))


def marked_words(text: str) -> list[str]:
    """Words of ``text`` in which each space became a mark and one mark was put in front.

    Every word starts with at least one mark; the first mark is left out of the
    returned string.  Joining ``mark + word`` over the result gives the marked text.
    """
    if not text:
        return []
    if _plain(text):
        return text.split(" ")
    marked = SPACE_MARK + text.replace(" ", SPACE_MARK)
    return [word[1:] for word in _MARKED_WORD.findall(marked)]


def spaced_words(text: str) -> list[str]:
    """Cut ``text`` before every space that a visible character follows; nothing is lost."""
    if not text:
        return []
    if _plain(text):
        first, *rest = text.split(" ")
        return [first, *[" " + word for word in rest]]
    first, *rest = _WORD_START.split(text)
    words = [" " + word for word in rest]
    return [first, *words] if first else words


def text_blocks(batch: pa.RecordBatch, column: str, max_chars: int = 2_000_000) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(first row, texts)`` for runs of rows holding about ``max_chars`` characters; null is empty."""
    texts = batch.column(column).to_pylist()
    start, size = 0, 0
    for row, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield start, [t or "" for t in texts[start:row + 1]]
            start, size = row + 1, 0
    if start < len(texts):
        yield start, [t or "" for t in texts[start:]]
