"""Tell the language of texts by hyperdimensional profiles.

Every letter has a long random vector of ones and minus ones. A run of letters is bound into one vector:
the letters' vectors, each permuted by its place in the run, are multiplied. A text's vector is the sum
of those of its runs, a language's prototype the sum of its training texts' vectors at equal length.
A text has the language whose prototype has the smallest angle to it.

Words are lower-cased and a blank stands for whatever lies between them, so runs also tell how words
begin and end. What all languages have in common is taken out of prototypes and texts before they are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import text_function
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Letters whose code points are equal modulo this number share a vector; all alphabets but the Chinese and
# Korean ones lie below it.
LETTER_VECTORS = 4096
# Lengths of text vectors are added up as whole numbers, which are the same in any order.
UNIT = 1 << 20
# A text is read in pieces of so many characters; their runs are added up.
PIECE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototypes of unit length, a row for each of ``languages``, and the direction common to them."""

    languages: list[str]
    prototypes: np.ndarray
    common: np.ndarray
    run: int


class TextEncoder:
    """Turns texts into vectors. A task makes its own: the tables are a function of the two numbers."""

    def __init__(self, dimensions: int, run: int):
        self.dimensions, self.run = dimensions, run
        base = np.random.default_rng(20_240).integers(0, 2, (LETTER_VECTORS + 1, dimensions), np.int8) * 2 - 1
        # For each place in a run all vectors, permuted by one step a place; row 0 is the blank.
        self.vectors = [np.roll(base, place, axis=1) for place in range(run)]
        # For every code point 0, or for a letter the row of its vector.
        self.rows = np.fromiter((c % LETTER_VECTORS + 1 if chr(c).isalpha() else 0 for c in range(0x110000)),
                                np.int16, 0x110000)

    def count_runs(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The different runs of letters and blanks, as numbers in base LETTER_VECTORS + 1, and their counts."""
        found, counts = [], []
        last = np.zeros(1, np.int64)  # a blank before the first word
        for at in range(0, len(text) + 1, PIECE):
            points = np.frombuffer(text[at:at + PIECE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            end = [0] if at + PIECE > len(text) else []
            rows = np.concatenate([last, self.rows[points], np.array(end, np.int64)])
            rows = rows[np.append(True, (rows[1:] > 0) | (rows[:-1] > 0))]  # one blank between words
            last = rows[max(len(rows) - self.run + 1, 0):]
            if len(rows) >= self.run:
                key = np.zeros(len(rows) - self.run + 1, np.int64)
                for place in range(self.run):
                    key = key * (LETTER_VECTORS + 1) + rows[place:len(key) + place]
                keys, n = np.unique(key, return_counts=True)
                found.append(keys)
                counts.append(n)
        if len(found) == 1:
            return found[0], counts[0]
        keys, where = np.unique(np.concatenate([last[:0], *found]), return_inverse=True)
        return keys, np.bincount(where, np.concatenate([last[:0], *counts]), len(keys)).astype(np.int64)

    def vector(self, text: str) -> np.ndarray | None:
        """The text's vector at unit length, or None if it has no letter."""
        keys, counts = self.count_runs(text)
        total = np.zeros(self.dimensions)
        for at in range(0, len(keys), 1024):
            left, bound = keys[at:at + 1024], np.int8(1)
            for place in reversed(range(self.run)):
                left, row = np.divmod(left, LETTER_VECTORS + 1)
                bound = self.vectors[place][row] * bound
            total += counts[at:at + 1024].astype(np.float32) @ bound.astype(np.float32)
        length = np.linalg.norm(total)
        return total / length if length else None


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
                  dimensions: int = 1024, run: int = 3) -> LanguageProfiles:
    """Learn a prototype for every language from all of ``docs`` that name one and have letters.

    The driver receives one vector a language. Repeated rows count each time.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(dimensions, run)
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = encoder.vector(text.as_py())
                if vector is not None:
                    sums.setdefault(language, np.zeros(dimensions, np.int64))
                    sums[language] += np.rint(vector * UNIT).astype(np.int64)
        for language, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * dimensions, pa.string()), pa.array(np.arange(dimensions, dtype=np.int32)),
                 pa.array(total)], names=["language", "place", "total"])

    known = docs.select(F.col(language_column).alias("language"), F.col(text_column).alias("text")).dropna()
    rows = known.mapInArrow(bundle, "language string, place int, total long").groupBy("language", "place").agg(
        F.sum("total").alias("total")).collect()
    languages = sorted({r["language"] for r in rows})
    index = {language: i for i, language in enumerate(languages)}
    totals = np.zeros((len(languages), dimensions))
    for r in rows:
        totals[index[r["language"]], r["place"]] = r["total"]
    unit = totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1)
    common = unit.mean(axis=0) if len(languages) > 1 else np.zeros(dimensions)
    own = unit - common
    return LanguageProfiles(languages, own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-12), common, run)


def predict_language(docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text",
                     column: str = "language", unknown: str = "und") -> DataFrame:
    """Adds ``column``: a struct of the language and a score from 0 to 1, the cosine's place between -1 and 1.

    A text that is null or has no letter is ``unknown`` with score 0, as is every text if no language was
    learned. Of languages at an equal angle the first by name is chosen.
    """
    def start():
        encoder = TextEncoder(len(profiles.common), profiles.run)

        def each(texts: list[str]) -> list[dict]:
            out = []
            for text in texts:
                vector = encoder.vector(text) if profiles.languages else None
                if vector is None:
                    out.append({"language": unknown, "score": 0.0})
                    continue
                own = vector - profiles.common
                cosines = profiles.prototypes @ own / max(np.linalg.norm(own), 1e-12)
                best = int(cosines.argmax())
                out.append({"language": profiles.languages[best], "score": float(np.clip((cosines[best] + 1) / 2, 0, 1))})
            return out
        return each

    return docs.withColumn(column, text_function(start, "language string, score double")(text_column))
