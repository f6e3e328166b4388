"""Find and remove passages of benchmark items in training documents.

The items' words go into one generalised suffix automaton. Reading a document word by word, the
automaton gives the length of the longest passage of any item that ends at each word; a passage
of ``window`` words or more (or a whole item, if shorter) is a hit.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import text_function
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Words are runs of digits, ASCII letters in lower case and all characters beyond ASCII.
WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
BYTE_CLASSES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                     for c in range(256))

OVERLAP = "n_words long, n_hit long, longest long, spans array<struct<first:int,last:int>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(BYTE_CLASSES).split()


class PassageIndex:
    """Suffix automaton of the items' word sequences; items shorter than ``window`` words only if ``short_items``."""

    def __init__(self, items: list[tuple[str, str]], window: int, short_items: bool = True):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.names: list[str] = []
        sequences: list[list[int]] = []
        for name, text in items:
            words = words_of(text)
            if words and (short_items or len(words) >= window):
                words = [self.ids.setdefault(w, len(self.ids)) for w in words]
                state = 0
                for w in words:
                    state = self._extend(state, w)
                sequences.append(words)
                self.names.append(name)
        self.shortest = min([window, *map(len, sequences)])
        # Which items hold a window, and which are shorter than one, by the state that stands for it.
        self.owners: dict[int, set[int]] = {}
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(sequences):
            state = matched = 0
            for w in words:
                state, matched = self.step(state, matched, w)
                if matched >= window:
                    self.owners.setdefault(self._window_state(state), set()).add(item)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), item))

    def _extend(self, last: int, w: int) -> int:
        following = self.next[last].get(w)
        if following is not None and self.length[following] == self.length[last] + 1:
            return following
        if following is not None:
            return self._split(last, w, following)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        at = last
        while at >= 0 and w not in self.next[at]:
            self.next[at][w] = new
            at = self.link[at]
        if at >= 0:
            following = self.next[at][w]
            exact = self.length[following] == self.length[at] + 1
            self.link[new] = following if exact else self._split(at, w, following)
        return new

    def _split(self, at: int, w: int, following: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[following]))
        self.length.append(self.length[at] + 1)
        self.link.append(self.link[following])
        self.link[following] = copy
        while at >= 0 and self.next[at].get(w) == following:
            self.next[at][w] = copy
            at = self.link[at]
        return copy

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of what ``state`` stands for."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def step(self, state: int, matched: int, w: int) -> tuple[int, int]:
        """The longest passage that ends with word ``w``, after the longest one before it."""
        while state and w not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if w in self.next[state]:
            return self.next[state][w], matched + 1
        return 0, 0

    def overlap(self, text: str) -> dict:
        words = words_of(text)
        found: set[int] = set()
        spans: list[list[int]] = []
        longest = 0
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        for first, end in edges.reshape(-1, 2):
            if end - first < self.shortest:
                continue
            state = matched = 0
            for i, w in enumerate(ids[first:end].tolist(), int(first)):
                state, matched = self.step(state, matched, w)
                reach = 0
                if matched >= self.window:
                    reach = matched
                    found |= self.owners[self._window_state(state)]
                if self.short:
                    at = state
                    while at > 0:
                        for n, item in self.short.get(at, ()):
                            if n <= matched:
                                found.add(item)
                                reach = max(reach, n)
                        at = self.link[at]
                if reach:
                    longest = max(longest, reach)
                    start = i - reach + 1
                    while spans and spans[-1][1] >= start - 1:
                        start = min(start, spans.pop()[0])
                    spans.append([start, i])
        return {"n_words": len(words), "n_hit": sum(b - a + 1 for a, b in spans), "longest": longest,
                "spans": [{"first": a, "last": b} for a, b in spans],
                "items": sorted({self.names[i] for i in found})}


def item_blocks(items: DataFrame, id_column: str, text_column: str, block_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, so that neither an automaton nor its broadcast grows with the table."""
    block, size = [], 0
    rows = items.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("string"), text_column)
    for name, text in rows.toLocalIterator():
        block.append((name or "", text))
        size += len(text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block:
        yield block


def overlap_function(spark, block: list[tuple[str, str]], window: int, short_items: bool) -> Callable:
    shared = spark.sparkContext.broadcast(block)

    def start():
        index = PassageIndex(shared.value, window, short_items)
        return lambda texts: [index.overlap(t) for t in texts]

    return text_function(start, OVERLAP)


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, id_column: str = "item_id",
                  text_column: str = "text", column: str = "overlap", block_chars: int = 8_000_000,
                  short_items: bool = True) -> DataFrame:
    """``docs`` with a struct ``column``: n_words, n_hit, longest, spans (word positions), items (ids as strings).

    A null or empty text has no words; items without words, and an empty item table, never match;
    repeated items are reported under each of their ids. An item of fewer than ``window`` words
    matches as a whole, or never without ``short_items``. Item tables beyond ``block_chars``
    characters are looked up block by block and the results united, with nothing left out.
    """
    spark = docs.sparkSession
    parts = []
    for n, block in enumerate(item_blocks(items, id_column, text_column, block_chars) or []):
        parts.append(f"{column}_{n}")
        docs = docs.withColumn(parts[-1], overlap_function(spark, block, window, short_items)(text_column))
    if not parts:
        docs = docs.withColumn(f"{column}_0", overlap_function(spark, [], window, short_items)(text_column))
        parts = [f"{column}_0"]
    if len(parts) == 1:
        return docs.withColumnRenamed(parts[0], column)
    spans = F.array_sort(F.flatten(F.array(*[F.col(p)["spans"] for p in parts])))
    positions = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))
    return docs.withColumn(column, F.struct(
        F.col(parts[0])["n_words"].alias("n_words"), F.size(positions).cast("long").alias("n_hit"),
        F.greatest(*[F.col(p)["longest"] for p in parts]).alias("longest"), spans.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(p)["items"] for p in parts])))).alias("items"),
    )).drop(*parts)


def without_spans(texts: list[str], spans: list[list[dict]]) -> list[str]:
    """Each text without the words of its spans and what stands between them."""
    out = []
    for text, cut in zip(texts, spans):
        if text and cut:
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for s in sorted(cut, key=lambda s: s["first"]):
                kept.append(text[at:max(at, places[s["first"]][0])])
                at = max(at, places[s["last"]][1])
            text = "".join(kept) + text[at:]
        out.append(text)
    return out


def remove_overlaps(docs: DataFrame, items: DataFrame, max_words: int = 9, max_coverage: float = 0.5,
                    text_column: str = "text") -> DataFrame:
    """Training documents without benchmark passages, in the columns of ``docs``.

    Passages longer than ``max_words`` words are cut out of a text; a document of which they
    cover more than ``max_coverage`` is dropped. Shorter items, such as a single name, are no reason
    to change a text. Documents without such passages stay as they are.
    """
    found = find_overlaps(docs, items, max_words + 1, column="_overlap", text_column=text_column, short_items=False)

    @F.arrow_udf(returnType="string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(without_spans(texts.to_pylist(), spans.to_pylist()), pa.string())

    overlap = F.col("_overlap")
    hit = overlap["n_hit"] > 0
    shorter = cut(F.when(hit, F.col(text_column)), F.when(hit, overlap["spans"]))
    return (found.where(~hit | (overlap["n_hit"] / overlap["n_words"] <= max_coverage))
            .withColumn(text_column, F.when(hit, shorter).otherwise(F.col(text_column))).select(*docs.columns))
