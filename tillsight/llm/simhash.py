"""Near-duplicate documents by SimHash: fingerprints that differ in few bits belong together.

A fingerprint has 64 bits, each the majority vote of the text's shingle hashes. For at most
``max_bits`` differences, some segments of two fingerprints must be equal (pigeonhole): those are
the join keys. Within such a bucket the segments form a ring, and a pair of near fingerprints has
a place from which every chain of consecutive segments stays within its share of the allowed
differences (pigeonring). Pairs without one are pruned before their whole distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.texts import text_function
from tillsight.session import materialize
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SEED = 42


def fingerprint(text: str, shingle: int) -> int:
    """The signed 64-bit fingerprint of the text's ``shingle``-word shingles; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle + 1)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                       zip(starts, (ends - 1)[min(shingle, len(words)) - 1:].tolist())], "<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def segment_bounds(segments: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment."""
    cuts = [64 * i // segments for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def bucket_keys(value: Column, segments: int, max_bits: int) -> Column:
    """One key for every choice of segments that two near fingerprints can have in common."""
    parts = [(F.shiftrightunsigned(value, a).bitwiseAND(F.lit((1 << w) - 1)), w) for a, w in segment_bounds(segments)]
    keys = []
    for n, chosen in enumerate(combinations(parts, segments - max_bits)):
        joined = reduce(lambda key, part: F.shiftleft(key, part[1]).bitwiseOR(part[0]), chosen, F.lit(n).cast("long"))
        keys.append(joined)
    return F.array(*keys)


def near(one: np.ndarray, other: np.ndarray, segments: int, max_bits: int, chain: int = 4) -> np.ndarray:
    """Whether fingerprints differ in at most ``max_bits`` bits: the ring's chains first, then the distance."""
    differing = one ^ other
    boxes = np.array([np.bitwise_count((differing >> np.uint64(a)) & np.uint64((1 << w) - 1)).astype(np.int16)
                      for a, w in segment_bounds(segments)])
    viable = np.ones_like(boxes, bool)
    total = np.zeros_like(boxes)
    for length in range(1, chain + 1):
        total += np.roll(boxes, 1 - length, axis=0)
        viable &= total * segments <= length * max_bits
    out = viable.any(axis=0)
    out[out] = np.bitwise_count(differing[out]) <= max_bits
    return out


def bucket_links(values: np.ndarray, segments: int, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever is near within one bucket: at most one fewer than its fingerprints."""
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            found = near(left, one, segments, max_bits)
            for other in left[found]:
                yield one, other
            queue.extend(left[found])
            left = left[~found]


def link_fingerprints(values: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(a, b): links between distinct fingerprints (column value), enough to connect all near ones."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_left, left = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([key_left, batch.column(0).to_numpy()])
            found = np.concatenate([left, batch.column(1).to_numpy().view(np.uint64)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last bucket may go on
            yield from linked(keys[:last], found[:last])
            key_left, left = keys[last:], found[last:]
        yield from linked(key_left, left)

    def linked(keys: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(keys)) + 1
        starts, ends = np.concatenate([[0], cuts]).astype(np.int64), np.concatenate([cuts, [len(keys)]]).astype(np.int64)
        pairs = starts[ends - starts == 2]
        good = pairs[near(found[pairs], found[pairs + 1], segments, max_bits)]
        a, b = [found[good]], [found[good + 1]]
        for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
            more = list(bucket_links(found[start:end], segments, max_bits))
            if more:
                one, other = np.array(more, np.uint64).T
                a.append(one)
                b.append(other)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])

    keyed = values.select(F.explode(bucket_keys(F.col("value"), segments, max_bits)).alias("key"), "value")
    parts = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "key").sortWithinPartitions("key").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 7,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): documents whose fingerprints are linked share a component.

    The component is the smallest id reachable over links of at most ``max_bits`` bits. A null or
    empty text has fingerprint 0 and is linked like any other; a text of fewer words than a shingle
    is one shingle; repeated rows are returned as often as they come; an empty table gives no rows.
    Equal fingerprints are united before the search, so copies cost nothing there. Seven segments
    suit some hundred million distinct fingerprints; eight make buckets another 30 times smaller.
    """
    value = text_function(lambda: lambda texts: [fingerprint(t, shingle) for t in texts], "value long")
    hashed = materialize(docs.select(F.col(id_column).alias("id"), value(text_column).alias("value")))
    return hashed.join(group_fingerprints(hashed, max_bits, segments), "value").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("value")), 16, "0").alias("fingerprint"), "component_id")


def group_fingerprints(hashed: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """(value, component_id) for every fingerprint of ``hashed`` (id, value): the smallest id linked to it."""
    classes = materialize(hashed.groupBy("value").agg(F.min("id").alias("first")))
    groups = materialize(connected_components(link_fingerprints(classes, max_bits, segments)))
    linked = classes.join(groups.withColumnRenamed("node", "value"), "value")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    # Fingerprints without a near one keep their own first document.
    return materialize(classes.join(linked.join(smallest, "component").select("value", "smallest"), "value", "left")
                       .select("value", F.coalesce("smallest", "first").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, segments: int = 7,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, then the smallest fingerprint.

    Ids need not be unique or known: rows are told apart by their texts, so different texts under one id, or without
    an id, all stay. Null ids come last. Of rows alike in id and fingerprint one stays.
    """
    value = text_function(lambda: lambda texts: [fingerprint(t, shingle) for t in texts], "value long")
    marked = materialize(docs.select(F.struct(*docs.columns).alias("row"), value(text_column).alias("value")))
    # Each row's place in the order of ids stands for it, so that every row counts and none is taken for another.
    key = F.struct(F.col(f"row.{id_column}").isNull().alias("unknown"), F.col(f"row.{id_column}").alias("id"), "value",
                   F.xxhash64(f"row.{text_column}").alias("text"))
    groups = group_fingerprints(marked.select(key.alias("id"), "value"), max_bits, segments)
    best = marked.select("row", "value", key.alias("key")).join(groups, "value").where(F.col("key") == F.col("component_id"))
    # Only exact copies of one row's id and text are left to choose from.
    return best.groupBy("component_id").agg(F.any_value("row").alias("row")).select("row.*")
