"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

The codebooks are learned by Lloyd's algorithm in whole numbers, so the result does not depend on how
Spark splits the rows. Every vector's codes and exact distances are kept from round to round. A part
whose entry did not move compares only the entries that did move with its stored distance; only parts
whose entry moved are compared with the whole codebook. Late rounds, in which few entries still
move, therefore cost little, and the codes are those of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import materialize
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry of ``book`` nearest to each row of ``x``, the first among equals."""
    distances = np.zeros((len(x), len(book)), np.int64)
    for place in range(x.shape[1]):
        apart = x[:, place, None] - book[None, :, place]
        distances += apart * apart
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(x)), index]


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, distances: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` of one part up to date after the entries ``moved`` (true or false each)."""
    stale = moved[codes]
    if stale.any():
        codes[stale], distances[stale] = nearest(x[stale], book)
    active = np.flatnonzero(moved)
    steady = np.flatnonzero(~stale)
    if len(active) and len(steady):
        index, distance = nearest(x[steady], book[active])
        index = active[index]
        held = distances[steady]
        closer = (distance < held) | ((distance == held) & (index < codes[steady]))
        codes[steady[closer]], distances[steady[closer]] = index[closer], distance[closer]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The lists of a column, all of one length, as rows of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(0, (n + 1) * width, width, dtype=np.int32), pa.array(rows.ravel(), kind))


def assign(coded: DataFrame, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """Every row's codes and distances for ``books`` (part, entry, place), of which ``moved`` (part, entry) changed."""
    parts, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), parts * width)
            codes, distances = matrix(batch.column("codes"), parts), matrix(batch.column("distances"), parts)
            for part in range(parts):
                reassign(x[:, part * width:(part + 1) * width], books[part], moved[part], codes[:, part], distances[:, part])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("x"), lists(codes, pa.int32()), lists(distances, pa.int64())],
                names=["row", "x", "codes", "distances"])

    return coded.mapInArrow(run, coded.schema)


def move_entries(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """New codebooks: each entry is the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = books.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            x, codes = matrix(batch.column("x"), parts * width), matrix(batch.column("codes"), parts)
            for part in range(parts):
                np.add.at(sums[part, :, :width], codes[:, part], x[:, part * width:(part + 1) * width])
                sums[part, :, width] += np.bincount(codes[:, part], minlength=entries)
        at = np.flatnonzero(np.repeat(sums[:, :, width] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(sums.ravel()[at])], names=["at", "total"])

    # One row for each number of the codebooks, whatever the number of vectors.
    rows = coded.select("x", "codes").mapInArrow(totals, "at long, total long").groupBy("at").agg(
        F.sum("total").alias("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows:
        sums[row["at"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def scaled(vectors: DataFrame, scale: int, keep: Sequence[str], vector_column: str) -> DataFrame:
    """(row, x): the kept columns and the vector in whole steps of 1 / ``scale``, without unusable vectors."""
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    step = F.transform(vector, lambda v: F.floor(v.cast("double") * scale))
    largest = F.sqrt(F.lit(2.0 ** 61) / F.size("x"))  # so that distances stay exact
    fits = F.forall("x", lambda v: F.abs(v) < F.least(largest, F.lit(2.0 ** 31)))
    return vectors.where(usable & (F.size(vector) > 0)).select(F.struct(*keep).alias("row"), step.alias("x")).select(
        "row", F.when(fits, F.col("x")).otherwise(F.raise_error(F.lit("a vector's components are too large"))).alias("x"))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                     id_column: str = "vec_id", vector_column: str = "embedding",
                     keep: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes for every vector, and the codebooks (part, entry, place within the part) that they refer to.

    Components become whole numbers, floor(``scale`` * x); vectors are cut into ``parts`` equal
    consecutive parts. Each part's codebook starts as that part of the ``entries`` vectors with the
    smallest ids (all vectors, if fewer) and moves ``rounds`` times. The rows hold the id, the columns
    named in ``keep``, ``codes`` (an entry's index for each part) and ``error`` (squared distance from
    the vector that the codes stand for).

    Vectors that are null, empty or hold null or non-finite components are left out. Repeated rows
    each get their codes; null ids come last in the choice of first entries; equal ids are told apart by
    their vectors. A table without usable vectors gives no rows and empty codebooks. All vectors must have one
    length, a multiple of ``parts``; another length, or components too large for exact distances, is an error.
    """
    keep = [id_column, *(c for c in keep if c != id_column)]
    whole = scaled(vectors, scale, keep, vector_column)
    first = whole.orderBy(F.col(f"row.{id_column}").asc_nulls_last(), "x").limit(entries).select("x").collect()
    length = len(first[0]["x"]) if first else parts
    if any(len(r["x"]) != length for r in first):
        raise ValueError("vectors differ in length")
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    same = F.when(F.size("x") == length, F.col("x")).otherwise(F.raise_error(F.lit("vectors differ in length")))
    # Every entry counts as moved at first, so that all parts are compared with all entries.
    coded = whole.select("row", same.cast("array<int>").alias("x"), F.array_repeat(F.lit(0), parts).alias("codes"),
                         F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"))
    moved = np.ones(books.shape[:2], bool)
    if first:
        for _ in range(rounds):
            coded = materialize(assign(coded, books, moved))
            last, books = books, move_entries(coded, books)
            moved = (books != last).any(axis=2)
        coded = materialize(assign(coded, books, moved))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return coded.select("row.*", "codes", error.alias("error")), books
