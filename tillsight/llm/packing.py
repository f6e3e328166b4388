"""Pack documents into as few fixed-length training sequences as possible.

Texts are tokenised in parallel and cut into pieces of at most one sequence. Pieces of equal
length are interchangeable, so the packing itself is planned on the table of piece lengths and
their counts, which never has more rows than a sequence has tokens, whatever the corpus size:

1. Dominance reduction (Martello and Toth): where one companion provably does at least as well
   as every other way to fill up a piece's sequence, that pair is fixed and leaves the instance.
2. The remaining lengths are placed longest first, each into the fullest sequence that has room.

Each piece then finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import string
from bisect import bisect_left, insort
from collections.abc import Iterator
from struct import pack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillsight.session import materialize
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

# Bytes of words and their token ids that a task remembers; beyond them the memory is emptied and filled anew.
REMEMBERED_BYTES = 40 << 20
# Beside its letters and ids, a word takes two object headers and its place in a growing dictionary.
ENTRY = 190
# Signs that are never part of a token with letters, as an apostrophe may be.
SIGNS = string.punctuation.replace("'", "")


def text_encoder(vocabulary: str):
    """A function from text to its token ids as little-endian 32-bit bytes.

    The vocabulary must treat a blank or a line break as a hard boundary between tokens that
    leaves no token itself, as vocabularies with word ends do; words are then encoded once each.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    known: dict[str, bytes] = {"": b""}
    held = 0

    def encode_words(words: list[str]) -> None:
        for word, coded in zip(words, tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            known[word] = pack(f"<{len(coded.ids)}I", *coded.ids)

    def encode_stems(stems: list[str]) -> None:
        """Words of letters, encoded as one text: each ends with the only token of it that marks a word end."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0].ids, "<u4")
        stops = (4 * (np.flatnonzero(ends[ids]) + 1)).tolist()
        if len(stops) != len(stems):  # letters that the vocabulary's pattern does not know as such
            return encode_words(stems)
        coded = ids.tobytes()
        known.update(zip(stems, map(coded.__getitem__, map(slice, [0, *stops], stops))))

    def learn(new: set[str]) -> None:
        nonlocal held
        # Case is ignored, and signs after letters are tokens of their own. Two letters are left out: the lower
        # case of one depends on its place, that of the other ends in a mark that joins the signs.
        parts = {}
        for w in new:
            stem = w.rstrip(SIGNS)
            if stem.isalpha() and "Σ" not in stem and "İ" not in stem:
                parts[w] = stem.lower(), w[len(stem):]
        stems = {stem for stem, _ in parts.values()}.difference(known)
        if stems:
            encode_stems(list(stems))
        others = new.difference(parts).union(signs for _, signs in parts.values()).difference(known)
        if others:
            encode_words(list(others))
        for w, (stem, signs) in parts.items():
            known[w] = known[stem] + known[signs] if signs else known[stem]
        held += 4 * sum(map(len, new)) + sum(map(len, map(known.__getitem__, new)))

    def encode(text: str) -> bytes:
        nonlocal held
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(known)
        if new and held + ENTRY * len(known) > REMEMBERED_BYTES:
            known.clear()
            known[""], held = b"", 0
            new = set(words).difference(known)
        if new:
            learn(new)
        return b"".join(map(known.__getitem__, words))

    return encode


def cut_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): every document's tokens plus ``end_id``, cut at ``capacity``."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")
    step = 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = text_encoder(vocabulary.value)
        for batch in batches:
            rows, numbers, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for number, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32"])

    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = StructType([StructField("id", chosen.schema["id"].dataType), StructField("piece", IntegerType()),
                         *[StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]])
    return chosen.mapInArrow(pieces, schema)


def reduce_dominated(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Fix dominating pairs, taking them out of ``counts``: (how many sequences, piece lengths) each.

    For a longest piece x, a companion y dominates every other filling when x + y is exactly full,
    or when no two remaining pieces fit beside x and y is the longest single one that does.
    """
    fixed = []
    lengths = sorted(counts)
    for x in sorted(counts, reverse=True):
        while counts.get(x, 0) > 0:
            room = capacity - x
            at = bisect_left(lengths, room + 1) - 1
            while at >= 0 and counts[lengths[at]] <= (lengths[at] == x):
                at -= 1
            if at < 0:
                fixed.append((counts[x], [x]))
                counts[x] = 0
                break
            y = lengths[at]
            smallest = []
            for z in lengths:
                smallest += [z] * min(2, counts[z] - (z == x))
                if len(smallest) >= 2:
                    break
            if y != room and len(smallest) >= 2 and sum(smallest[:2]) <= room:
                break
            n = counts[x] // 2 if x == y else min(counts[x], counts[y])
            fixed.append((n, [x, y]))
            counts[x] -= n
            counts[y] -= n
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Place lengths longest first into the fullest sequence with room: (how many sequences, (length, copies))."""
    open_rooms: list[int] = []
    groups: dict[int, list[tuple[int, tuple]]] = {}
    done = []

    def keep(room: int, n: int, content: tuple) -> None:
        if n and room == 0:
            done.append((n, content))
        elif n:
            if room not in groups:
                insort(open_rooms, room)
                groups[room] = []
            groups[room].append((n, content))

    for x in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[x]
        while left:
            at = bisect_left(open_rooms, x)
            if at < len(open_rooms):
                room = open_rooms[at]
                n, content = groups[room].pop()
                if not groups[room]:
                    del groups[room], open_rooms[at]
            else:
                room, n, content = capacity, left, ()
            copies = min(room // x, left)
            used = min(n, left // copies)
            keep(room - copies * x, used, (*content, (x, copies)))
            if content:
                keep(room, n - used, content)
            left -= used * copies
    return [(n, list(c)) for n, c in done + [g for gs in groups.values() for g in gs]]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first rank, last rank + 1, copies a sequence, first sequence, offset) covering every piece."""
    counts = dict(counts)
    groups = [(n, [(xs[0], 2)] if len(xs) == 2 and xs[0] == xs[1] else [(x, 1) for x in xs])
              for n, xs in reduce_dominated(counts, capacity)]
    rank: dict[int, int] = {}
    plan, sequence = [], 0
    for n, content in groups + best_fit(counts, capacity):
        offset = 0
        for x, copies in content:
            first = rank.get(x, 0)
            rank[x] = first + n * copies
            plan.append((x, first, rank[x], copies, sequence, offset))
            offset += x * copies
        sequence += n
    return plan


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text", spread: int = 64) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: the id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32, sequence_id and offset (place in the sequence; sequences have no gaps).
    A null or empty text is the end token alone; repeated rows are packed once each; a null id
    stays null; an empty table gives no rows. Other columns of ``docs`` are ignored.

    Pieces are ranked within (length, one of ``spread`` parts), so that a length held by a third
    of all pieces is ranked by many tasks.
    """
    spark = docs.sparkSession
    part = F.pmod(F.xxhash64("id", "piece"), F.lit(spread)).cast("int")
    pieces = materialize(cut_pieces(docs, vocabulary_path, capacity, end_id, id_column, text_column)
                         .withColumn("part", part))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most capacity x spread rows.
    before = by_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first long, last long, copies long, sequence long, base long")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    ranked = (pieces.withColumn("within", within)
              .join(F.broadcast(before), ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("within") - 1))
    nth = F.col("rank") - F.col("first")
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
    return placed.select(
        F.col("id").alias(id_column), "piece", "start", ranked["length"], "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("copies"))).cast("long").alias("sequence_id"),
        (F.col("base") + nth % F.col("copies") * ranked["length"]).cast("long").alias("offset"))
