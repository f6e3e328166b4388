"""Remove lines that repeat across documents, also with small changes, by MinHash.

A line's signature is drawn from all its character shingles: the smallest value of each of several hashes, of
which every few together are a band. Lines that share a band are candidates; they are linked if
the exact Jaccard similarity of their character shingles is high enough. Short lines have too
few shingles to draw from. A change inside one leaves less than 0.8 alike, so similar ones differ
at their ends only, and what they share holds one of the parts that are their bands. Of every connected component
of lines one occurrence stays.

Unlike lines that quote the same passage share bands too. Lines of one band that a comparison with its first line did
not unite are therefore compared only if they also have one of their rarest shingles in common. Similar lines
do, as they differ in few shingles; a common passage is not among the rarest of a line with other content.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.texts import pieces
from tillsight.session import materialize, state_dir
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

BANDS, ROWS = 10, 5  # bands of a signature and hashes in each

APART = 11  # bits by which the sketches of similar lines may differ

CROWDED = 100  # lines of a band from which on only those with a common rare shingle are compared

SKETCH = 48  # shingles of a line whose frequency is looked up

BLOCK = 1 << 18  # characters that are worked on at once

FACTOR = 0x9E3779B97F4A7C15  # odd, so that multiplying by it loses nothing


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(x: np.ndarray) -> np.ndarray:
    x = np.sort(x)
    return x[np.concatenate(([True], x[1:] != x[:-1]))] if len(x) else x


def characters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def blocks(sizes: list[int], most: int = 1 << 14) -> Iterator[slice]:
    """Runs of at most ``most`` items and, if they are not single, about ``BLOCK`` characters."""
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and (total + size > BLOCK or i - first == most):
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield slice(first, len(sizes))


def shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles, text after text, and how many each has; a shorter text is one shingle."""
    texts = [t if len(t) >= width else t.ljust(width) for t in texts]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    chars = characters(texts)
    n = len(chars) - width + 1
    hashes = np.zeros(n, np.uint64)
    for i in range(width):
        hashes = (hashes + chars[i:i + n]) * np.uint64(FACTOR)
    inside = np.ones(n, bool)
    inside[(np.cumsum(lengths)[:-1, None] - np.arange(1, width)).ravel()] = False
    return mixed(hashes[inside]), lengths - width + 1


Keys = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]  # keys of texts one after the other, and how many each has


def key_lists(texts: pa.Array, keys: Keys) -> pa.Array:
    """An array of keys for each text, empty for null."""
    counts = np.zeros(len(texts), np.int64)
    known = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
    texts = texts.drop_null().to_pylist()
    found = [np.zeros(0, np.uint64)]
    for block in blocks([len(t) for t in texts]):
        values, counts[known[block]] = keys(texts[block])
        found.append(values)
    ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))


def key_function(**kinds: Keys) -> Callable[..., Column]:
    """A column function from one text for each of ``kinds`` to a struct of their arrays of keys.

    One function finds all kinds, because each function in use has Python processes of its own.
    """
    @F.arrow_udf(returnType=f"struct<{','.join(f'{kind}:array<bigint>' for kind in kinds)}>")
    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in pieces(*(batch if len(kinds) > 1 else [batch])):  # Spark passes a single column as it is
                yield pa.StructArray.from_arrays([key_lists(x, keys) for x, keys in zip(texts, kinds.values())], list(kinds))

    return run.asNondeterministic()


def signature(width: int = 5) -> Keys:
    """A line's sketch and then its bands, all even, both from the smallest values of some hashes over its shingles.

    A band is a key of a few of these values. The sketch has one bit of each.
    """
    def keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingles(texts, width)
        starts = np.cumsum(counts) - counts
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        factors = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(BANDS, ROWS) | np.uint32(1)
        product = np.empty_like(short)
        out = np.zeros((len(texts), 1 + BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(texts), band, np.uint64)
            for factor in factors[band]:
                least = np.minimum.reduceat(np.multiply(short, factor, out=product), starts).astype(np.uint64)
                out[:, 0] = out[:, 0] << np.uint64(1) | least & np.uint64(1)
                key = mixed(key + least)
            out[:, 1 + band] = key & ~np.uint64(1)
        return out.ravel(), np.full(len(texts), 1 + BANDS)

    return keys


def bands(line: Column, width: int = 5) -> Column:
    return F.slice(key_function(signature=signature(width))(line)["signature"], 2, BANDS)


def may_be_similar(one: Column, other: Column) -> Column:
    """Whether so many bits of two sketches agree as do in all but some 3 of 1000 pairs of similarity 0.8."""
    return F.bit_count(one.bitwiseXOR(other)) <= APART


def part_length(shared: np.ndarray | int) -> np.ndarray | int:
    """The length of the parts by which lines are found that share so many characters in a row."""
    return shared - shared % np.where(shared <= 16, 1, np.where(shared <= 32, 2, 4))


def parts_of_short(similarity: float, width: int, min_chars: int = 40) -> Keys:
    """Keys, all odd, of parts of a short line, among them one of whatever a similar line can share with it.

    Of two similar lines one has less than ``min_chars`` characters.
    """
    def keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        longest = int(lengths.max())
        chars = np.zeros((len(texts), longest), np.uint64)
        chars[np.arange(longest) < lengths[:, None]] = characters(texts) + np.uint64(1)
        powers, inverses = (np.cumprod(np.full(longest + 1, x, np.uint64)) for x in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        sums = np.zeros((len(texts), longest + 1), np.uint64)
        np.cumsum(chars * powers[:longest], axis=1, out=sums[:, 1:])
        spare = np.floor((lengths - width + 1) * (1 - similarity) + 1e-6).astype(np.int64)
        least = part_length(lengths - np.maximum(spare, 0))
        rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for size in np.unique(part_length(np.arange(min(longest + 1, min_chars)))):
            wide = np.flatnonzero((least <= size) & (size <= lengths))
            at = 0
            while len(wide):
                rows.append(wide)
                found.append((sums[wide, at + size] - sums[wide, at]) * inverses[at])  # the same wherever the part stands
                at += 1
                wide = wide[at + size <= lengths[wide]]
        rows = np.concatenate(rows)
        return (np.concatenate(found) | np.uint64(1))[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(texts))

    return keys


def shared_parts(line: Column, similarity: float, width: int, min_chars: int = 40) -> Column:
    return key_function(parts=parts_of_short(similarity, width, min_chars))(line)["parts"]


def smallest_shingles(line: Column, width: int = 5) -> Column:
    """Hashes of at most ``SKETCH`` distinct shingles, the same ones in any line that has them, but for the largest."""
    def keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = shingles(texts, width)
        of = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
        every = distinct(of << np.uint64(48) | hashes >> np.uint64(16))
        of = (every >> np.uint64(48)).astype(np.int64)
        sizes = np.bincount(of, minlength=len(texts))
        first = np.arange(len(every)) - (np.cumsum(sizes) - sizes)[of] < SKETCH
        return every[first] & np.uint64((1 << 48) - 1), np.minimum(sizes, SKETCH)

    return key_function(smallest=keys)(line)["smallest"]


def similarities(one: list[str], other: list[str], width: int) -> np.ndarray:
    """The Jaccard similarity of the shingle sets of each pair of texts."""
    sides = []
    for side, texts in enumerate((one, other)):
        hashes, counts = shingles(texts, width)
        of = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
        sides.append(of << np.uint64(48) | hashes >> np.uint64(17) << np.uint64(1) | np.uint64(side))
    both = distinct(np.concatenate(sides))  # a shingle of both sides stands there twice, with last bits 0 and 1
    shared = np.bincount((both[1:][both[1:] >> np.uint64(1) == both[:-1] >> np.uint64(1)] >> np.uint64(48)).astype(np.int64),
                         minlength=len(one))
    return shared / (np.bincount((both >> np.uint64(48)).astype(np.int64), minlength=len(one)) - shared)


def broadcast_if_small(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A written table of few columns, to be broadcast only up to ``rows`` rows and else shuffled."""
    return F.broadcast(table) if table.count() <= rows else table


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float, width: int) -> DataFrame:
    """The candidate ``pairs`` (a, b) of lines whose shingle sets reach the Jaccard ``similarity``."""
    @F.arrow_udf(returnType="boolean")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        one, other = one.to_pylist(), other.to_pylist()
        found = [similarities(one[block], other[block], width) >= similarity - 1e-9
                 for block in blocks([len(a) + len(b) for a, b in zip(one, other)])]
        return pa.array(np.concatenate([np.zeros(0, bool), *found]))

    one, other = (texts.select(F.col("line_id").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").where(alike("a_line", "b_line")).select("a", "b")


def rare_shingles(texts: DataFrame, similarity: float = 0.75) -> DataFrame:
    """(line_id, rare): those of each line's rarest shingles that other lines of ``texts`` have too.

    Of two lines that share the given part of their shingles, one is among the rarest of both: each takes as many as
    such a pair may differ in, and one more.
    """
    sketches = texts.select("line_id", smallest_shingles(F.col("line")).alias("all"))
    single = materialize(sketches.select("line_id", F.size("all").alias("size"), F.explode("all").alias("shingle")))
    counts = single.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    known = single.join(counts, "shingle").groupBy("line_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    rarest = F.col("size") - F.ceil(F.col("size") * similarity) + 1
    left = F.greatest(rarest - (F.col("size") - F.size("common")), F.lit(0)).cast("int")  # its own shingles come first
    return known.select("line_id", F.transform(F.slice("common", F.lit(1), left), lambda c: c["shingle"]).alias("rare"))


def repeated_lines(signed: DataFrame, lines: DataFrame, similarity: float, width: int) -> DataFrame:
    """(line_id, component) of distinct lines with a near one.

    ``signed`` has line_id, sketch and bands of every line, ``lines`` has line_id and line; both may repeat.
    Short lines, whose bands are odd, are compared whatever their sketches are.
    """
    keyed = signed.select("line_id", "sketch", F.explode("bands").alias("band"))
    shared = materialize(keyed.groupBy("band").agg(F.min("line_id").alias("a"), F.max("line_id").alias("last"))
                         .where("a <> last").drop("last"))
    members = materialize(keyed.join(broadcast_if_small(shared), "band").distinct())
    near = (F.col("band") % 2 != 0) | may_be_similar(F.col("a_sketch"), F.col("b_sketch"))
    # First every line with the first of its band: that unites large groups without comparing all their pairs.
    first = members.where("line_id = a").select("band", F.col("sketch").alias("a_sketch"))
    firsts = materialize(members.where("line_id <> a").withColumnsRenamed({"line_id": "b", "sketch": "b_sketch"})
                         .join(first, "band").where(near).select("a", "b").distinct())
    # Only these are read again: lines like their band's first, and those of bands that may hold further groups.
    larger = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 2")
    needed = materialize(firsts.select(F.explode(F.array("a", "b")).alias("line_id")).union(
        members.where("line_id <> a").join(larger, "band", "left_semi").select("line_id")).distinct())
    texts = materialize(lines.join(broadcast_if_small(needed), "line_id", "left_semi").dropDuplicates(["line_id"]))
    links = materialize(similar_pairs(firsts, texts, similarity, width))
    groups = materialize(connected_components(links))
    # Then whatever shares a band and is still apart.
    placed = materialize(members.join(groups.withColumnRenamed("node", "line_id"), "line_id", "left")
                         .withColumn("component", F.coalesce("component", "line_id")))
    open_bands = placed.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                            F.max("component").alias("high")).where("n > 2 and low <> high").select("band", "n")
    apart = materialize(placed.where("line_id <> a").join(open_bands, "band").drop("a"))

    def pairs(rows: DataFrame, by: list[str]) -> DataFrame:
        one, other = (rows.select(*by, F.col("line_id").alias(x), F.col("sketch").alias(f"{x}_sketch"),
                                  F.col("component").alias(f"{x}_component")) for x in "ab")
        return one.join(other, by).where("a < b and a_component <> b_component").where(near).select("a", "b")

    rest = pairs(apart.where(F.col("n") < CROWDED), ["band"])
    crowded = apart.where(F.col("n") >= CROWDED)
    if not crowded.isEmpty():
        rare = rare_shingles(texts.join(crowded.select("line_id").distinct(), "line_id", "left_semi"))
        rest = rest.union(pairs(materialize(crowded.join(rare, "line_id").withColumn("rare", F.explode("rare"))), ["band", "rare"]))
    more = materialize(similar_pairs(materialize(rest.distinct()), texts, similarity, width))
    if more.isEmpty():
        return groups.withColumnRenamed("node", "line_id")
    return materialize(connected_components(links.union(more))).withColumnRenamed("node", "line_id")


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, width: int = 5, min_chars: int = 40,
                        id_column: str = "doc_id", text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` without lines that repeat another line of any document, exactly or nearly.

    Lines are what line breaks separate; those under ``min_chars`` characters without a letter
    (closing brackets, rules, numbers) are left alone. Of each group of similar lines the first occurrence in
    one document stays, the same document for all lines that the same documents share. Texts without
    removed lines, nulls and empty texts stay as they are; a text may become empty, its row stays.
    Rows equal in id and text are one document and change alike. ``count_column`` adds the number of
    removed lines. Lines are identified by 64-bit hashes.
    """
    spark = docs.sparkSession
    document = F.xxhash64(F.col(id_column), F.col(text_column))
    # Named first, so that both are computed once a document and not again for every line.
    numbered = docs.select(document.alias("document"), F.split(text_column, "\n").alias("lines")).select(
        "document", F.posexplode("lines").alias("place", "line"))
    length = F.length("line")
    lines = numbered.where((length >= min_chars) | F.col("line").rlike(r"\p{L}")).withColumn("line_id", F.xxhash64("line"))
    folder = state_dir(spark, "lines")
    # Lines somewhat longer than short ones have both kinds of bands, as they can be similar to either.
    keys = key_function(signature=signature(width), parts=parts_of_short(similarity, width, min_chars))(
        F.when(length >= min_chars, F.col("line")), F.when(length * similarity < min_chars, F.col("line")))
    lines.select("line_id", "document", "place", keys.alias("keys")).select(
        "line_id", "document", "place", F.get("keys.signature", F.lit(0)).alias("sketch"),
        F.concat(F.slice("keys.signature", 2, BANDS), "keys.parts").alias("bands")).write.parquet(folder)
    signed = spark.read.parquet(folder)
    groups = repeated_lines(signed, lines.select("line_id", "line"), similarity, width)
    # Document and place as one number, so that the first occurrence is a plain minimum.
    at = (F.col("document").cast("decimal(38,0)") * F.lit(1 << 31) + F.col("place")).cast("decimal(38,0)")
    places = signed.select("line_id", "document", "place", at.alias("at"))
    distinct = places.groupBy("line_id").agg(F.min("at").alias("at"), F.count("*").alias("n"))
    grouped = distinct.join(groups, "line_id", "left").withColumn("component", F.coalesce("component", "line_id"))
    kept = grouped.groupBy("component").agg(F.min("at").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeats = materialize(grouped.join(kept.drop("n"), "component").select("line_id", "kept"))
    removed = materialize(places.join(broadcast_if_small(repeats), "line_id").where("at <> kept")
                          .groupBy(F.col("document").alias("_document")).agg(F.collect_set("place").alias("_removed")))
    def without_removed(every: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_removed"))
        return F.array_join(F.transform(left, lambda i: F.get(every, i)), "\n")

    rest = F.transform(F.array(F.split(text_column, "\n")), without_removed)[0]
    out = docs.withColumn("_document", document).join(removed, "_document", "left").withColumn(
        text_column, F.when(F.col("_removed").isNull(), F.col(text_column)).otherwise(rest))
    if count_column:
        return out.withColumn(count_column, F.greatest(F.size("_removed"), F.lit(0))).select(*docs.columns, count_column)
    return out.select(*docs.columns)
