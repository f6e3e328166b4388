"""Score document quality by co-training: two classifiers with separate views teach each other.

One classifier sees only the text's content (hashed character sequences), the other only page
metadata (its categories, length and layout). Starting from labelled documents, each round both
score all unlabelled ones, label those they are surest of and pass them to the other. A classifier is
a least-squares fit, for which Spark adds up products of features, so any number of documents can
take part. The two scores, each calibrated on labelled documents it was not fitted on, are then
combined for every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.lines import broadcast_if_small
from tillsight.llm.texts import pieces, text_function
from tillsight.session import materialize
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

BUCKETS = 1024


def content_features(text: str) -> np.ndarray:
    """Shares of hashed three-byte sequences, compressed by a square root."""
    b = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(b), 1 << 20):
        x = b[at:at + (1 << 20) + 2].astype(np.uint32)
        if len(x) > 2:
            codes = (x[:-2] * 65536 + x[1:-1] * 256 + x[2:]) * np.uint32(2654435761) >> np.uint32(22)
            counts += np.bincount(codes, minlength=BUCKETS)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def metadata_features(row: Sequence, buckets: int = 256) -> np.ndarray:
    """Hashed categories, then the page's measures (numbers; null counts as 0)."""
    categories, measures = row
    out = np.zeros(buckets + len(measures), np.float32)
    for i, value in enumerate(categories):
        out[crc32(f"{i}={value}".encode()) % buckets] = 1
    out[buckets:] = [m or 0.0 for m in measures]
    return out


def measures(text: Column) -> Column:
    """Size and layout of a page, none of its words: length, lines, and what share is blank."""
    length = F.coalesce(F.length(text), F.lit(0))
    lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
    blanks = F.length(text) - F.length(F.translate(text, " ", ""))
    return F.array(F.log1p(length) / 10, F.log1p(length / lines) / 10, blanks / F.greatest(length, F.lit(1)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 3e-3, steps: int = 100) -> np.ndarray:
    """Weights and offset of a logistic regression in which both labels weigh alike."""
    x = np.column_stack((x, np.ones(len(x), x.dtype)))
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    w = np.zeros(x.shape[1])
    ahead, last = w, w
    rate = 4 / max(1e-9, float((weight[:, None] * x ** 2).sum()))
    for step in range(steps):  # accelerated gradient steps
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        last, w = w, ahead - rate * (x.T @ (weight * (p - y)) + ridge * rate * ahead)
        ahead = w + step / (step + 3) * (w - last)
    return w


def values(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


def calibrate(value: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and offset that turn a classifier's values into log-odds."""
    return fit_logistic(value[:, None], y, ridge=1e-3, steps=200)


def matrix(vectors: pa.Array | list[bytearray]) -> np.ndarray:
    """Stored feature vectors as rows, with a last column of ones for the offset."""
    rows = vectors.to_pylist() if isinstance(vectors, pa.Array) else vectors
    x = np.frombuffer(b"".join(rows), np.float16).reshape(len(rows), -1)
    return np.column_stack((x, np.ones(len(x), np.float16))).astype(np.float32)


def products(x: np.ndarray, bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """For either label the sum of its rows' products; the last cell is their number."""
    return np.stack([x[rows].T @ x[rows] for rows in (bad, good)])


def fit_products(known: np.ndarray, passed: np.ndarray | None = None, trust: float = 0.1, ridge: float = 1e-3) -> np.ndarray:
    """Weights and offset of a least-squares fit in which both labels weigh alike.

    Rows that the other view has ``passed`` weigh ``trust`` in all, however many they are.
    """
    means = []
    for label in (0, 1):
        mean = known[label].astype(np.float64) / known[label][-1, -1]
        if passed is not None and passed[label][-1, -1] > 0:
            mean = (1 - trust) * mean + trust * passed[label].astype(np.float64) / passed[label][-1, -1]
        means.append(mean)
    penalty = np.full(len(means[0]), ridge)
    penalty[-1] = 1e-9
    return np.linalg.solve((means[0] + means[1]) / 2 + np.diag(penalty), (means[1][:, -1] - means[0][:, -1]) / 2)


def confident_products(unlabelled: DataFrame, fitted: list[np.ndarray], low: float, high: float) -> list[np.ndarray] | None:
    """What each view learns from the other: products of the rows that the other is surest of.

    These are the shares ``low`` and ``high`` of all rows with the lowest and highest values. None without rows.
    """
    @F.arrow_udf(returnType="struct<v0:double,v1:double>")
    def both(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for views in pieces(*batch):
                yield pa.StructArray.from_arrays([pa.array(matrix(x) @ w) for x, w in zip(views, fitted)], ["v0", "v1"])

    valued = unlabelled.select(both.asNondeterministic()("_content", "_metadata").alias("v")).select("v.*")
    edges = valued.agg(*[F.percentile_approx(v, [low, 1 - high], 10000) for v in ("v0", "v1")]).first()
    if edges[0] is None:
        return None
    halves = [np.triu_indices(len(w)) for w in fitted]  # products are symmetric

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2, len(w), len(w)), np.float32) for w in fitted]
        for views in ([matrix(x) for x in rows] for batch in batches for rows in pieces(*batch.columns)):
            for view, (bottom, top) in enumerate(edges):
                value = views[view] @ fitted[view]
                sums[1 - view] += products(views[1 - view], (value <= bottom) & (value < top), (value >= top) & (value > bottom))
        yield pa.record_batch([pa.array([b"".join(x[:, i, j].tobytes() for x, (i, j) in zip(sums, halves))], pa.binary())], ["sums"])

    # One task a core, as each passes on some megabytes of sums.
    tasks = unlabelled.select("_content", "_metadata").coalesce(unlabelled.sparkSession.sparkContext.defaultParallelism)
    total = tasks.mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row[0], np.float32)).treeReduce(np.add, depth=4)
    out = []
    for w, (i, j), half in zip(fitted, halves, np.split(total, [2 * len(halves[0][0])])):
        whole = np.zeros((2, len(w), len(w)), np.float32)
        whole[:, i, j] = whole[:, j, i] = half.reshape(2, -1)
        out.append(whole)
    return out


def co_train(views: list[np.ndarray], labels: np.ndarray, unlabelled: DataFrame, rounds: int = 4,
             share: float = 0.05) -> list[tuple[np.ndarray, np.ndarray]]:
    """(weights, calibration) of each view; ``views`` are the labelled rows.

    Every fourth row of either label is kept for calibration. Each round, both views label the rows
    of ``unlabelled`` that they are surest of for the other, in the proportions of the labels: first
    the ``share`` of all, then as much more every round.
    """
    checked = np.zeros(len(labels), bool)
    for y in (0, 1):
        checked[np.flatnonzero(labels == y)[::4]] = True
    known = [products(v, ~checked & (labels == 0), ~checked & (labels == 1)) for v in views]
    positive = float((labels[~checked] == 1).mean())
    fitted = [fit_products(k) for k in known]
    for n in range(1, rounds + 1):
        passed = confident_products(unlabelled, fitted, n * share * (1 - positive), n * share * positive)
        if passed is None:
            break
        fitted = [fit_products(k, p) for k, p in zip(known, passed)]
    return [(w, calibrate(v[checked] @ w, labels[checked])) for v, w in zip(views, fitted)]


def score_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str], sample: int = 1500, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """``docs`` with text_score, metadata_score and quality_score (0 to 1, from 0.5 on rather good).

    Fits on at most ``sample`` documents of either label, chosen by a hash of the id, and on all
    unlabelled ones. A null text is an empty one, null metadata a category of its own. Without both
    labels every score is 0.5.
    """
    spark = docs.sparkSession
    meta = F.struct(F.array(*[F.col(c).cast("string") for c in metadata]).alias("categories"),
                    measures(F.col(text_column)).alias("measures"))
    known = materialize(labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("_id")).agg(
        F.max(label_column).alias("_label")))
    chosen = [known.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample) for y in (0, 1)]

    # One function for both views: each function in use has Python processes of its own.
    @F.arrow_udf(returnType="struct<_content:binary,_metadata:binary>")
    def features(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts, rows in pieces(*batch):
                views = ([content_features(t or "") for t in texts.to_pylist()],
                         [metadata_features((r["categories"], r["measures"])) for r in rows.to_pylist()])
                yield pa.StructArray.from_arrays(
                    [pa.array([x.astype(np.float16).tobytes() for x in view], pa.binary()) for view in views], ["_content", "_metadata"])

    def vectors(rows: DataFrame, *more: str) -> DataFrame:
        return rows.select("_id", *more, features.asNondeterministic()("_text", "_meta").alias("_views")).select(
            "_id", *more, "_views.*")

    pages = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), meta.alias("_meta"))
    # At most twice the sample's rows, as short vectors; more only where ids repeat.
    rows = vectors(pages.join(F.broadcast(chosen[0].union(chosen[1])), "_id"), "_label").limit(4 * sample).collect()
    rows.sort(key=lambda r: (r["_id"], r["_label"], bytes(r["_content"])))
    target = np.array([r["_label"] for r in rows])
    fitted = None
    if (target == 0).sum() > 4 and (target == 1).sum() > 4:
        unlabelled = materialize(vectors(pages).join(broadcast_if_small(known.select("_id")), "_id", "left_anti"))
        fitted = co_train([matrix([r[c] for r in rows]) for c in ("_content", "_metadata")], target, unlabelled)
    shared = spark.sparkContext.broadcast(fitted)

    def start_content():
        if shared.value is None:
            return lambda texts: [0.0] * len(texts)
        w, (slope, offset) = shared.value[0]
        return lambda texts: [float(slope * values(content_features(t), w) + offset) for t in texts]

    def chance(odds: Column) -> Column:
        return 1 / (1 + F.exp(-odds))

    odds = "text_odds", "metadata_odds"
    scored = docs.withColumn(odds[0], text_function(start_content, "x double")(text_column)).withColumn(
        odds[1], metadata_odds(meta, fitted))
    return scored.withColumns({"text_score": chance(F.col(odds[0])), "metadata_score": chance(F.col(odds[1])),
                               "quality_score": chance(F.col(odds[0]) + F.col(odds[1]))}).drop(*odds)


def metadata_odds(meta: Column, fitted: list | None, buckets: int = 256) -> Column:
    """The metadata classifier as a column expression, its weights a literal array."""
    if fitted is None:
        return F.lit(0.0)
    w, (slope, offset) = fitted[1]
    table = F.array(*[F.lit(float(x)) for x in w[:buckets]])
    slots = F.array_distinct(F.transform(meta["categories"], lambda v, i: (F.crc32(F.encode(F.concat(
        i.cast("string"), F.lit("="), F.coalesce(v, F.lit("None"))), "UTF-8")) % buckets).cast("int")))
    total = F.aggregate(slots, F.lit(0.0), lambda a, s: a + F.get(table, s))
    for k, x in enumerate(w[buckets:-1]):
        total = total + F.coalesce(meta["measures"][k], F.lit(0.0)) * float(x)
    return float(slope) * (total + float(w[-1])) + float(offset)
