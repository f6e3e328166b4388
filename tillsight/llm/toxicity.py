"""Score texts for toxicity with a subsequence string kernel.

The kernel compares two strings by the letter sequences they share, gaps allowed at a price, so an
insult with inserted characters stays close to the plain one. Landmarks (Nyström) turn it into a
short feature vector, on which a linear support vector machine is trained with labelled sentences.
Labels belong to whole texts, so training looks for the place in each toxic text that decides: it
alternates between fitting the machine and choosing each text's strongest place, and takes the
strongest places of clean texts as further examples of clean ones.

The trained machine is a weight for every letter sequence of its landmarks. Scoring therefore
reads each text once and adds up weights within a sliding window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.texts import text_function
from tillsight.tasks import ship_with_tasks

ship_with_tasks(__name__)

ORDER = 4  # letters of a subsequence
GAPS = 2  # letters or signs it may skip
DECAY = 0.8  # price of each
BLANK = 31  # white space: a subsequence may start with it, to tell a word's start, but not cross it
WINDOW = 12  # characters in which subsequences may start
CLASSES = 32  # no letter, a-z, four classes of other letters, white space
OFFSETS = [(g, DECAY ** sum(g)) for g in product(range(GAPS + 1), repeat=ORDER - 1) if sum(g) <= GAPS]
BLOCK = 1 << 20
COST = 1.0  # of a mistake, against the size of the machine's weights
FLOOR = 1e-3  # smallest eigenvalue kept, as a share of the largest


def letter_classes() -> np.ndarray:
    """The class of every code point; case is ignored."""
    table = np.zeros(0x110000, np.uint8)
    for c in range(0x30000):
        letter = chr(c)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[c] = low - 96 if 97 <= low <= 122 else 27 + low % 4
        elif chr(c).isspace():
            table[c] = BLANK
    return table


def letters_of(text: str, table: np.ndarray) -> np.ndarray:
    """Letter classes of a text; signs that separate single letters, as in 'a-b-c', are left out."""
    classes = table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    classes = np.concatenate(([BLANK], classes)).astype(np.uint8)
    letter = np.concatenate(([False, False], (classes > 0) & (classes < BLANK), [False, False]))
    single = letter[2:-2] & ~letter[1:-3] & ~letter[3:-1]
    between = np.concatenate(([False], single[:-2] & single[2:], [False])) if len(single) > 2 else np.zeros(len(single), bool)
    return classes[~(between & ~letter[2:-2])]


def responses(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights of all subsequences that start at each place."""
    padded = np.concatenate((letters, np.zeros(ORDER + GAPS, np.uint8))).astype(np.int32)
    n = len(letters)
    word = np.cumsum(padded == BLANK, dtype=np.int32)
    out = np.zeros(n, np.float32)
    for gaps, price in OFFSETS:
        code, at = padded[:n], 0
        for g in gaps:
            at += g + 1
            code = code * CLASSES + padded[at:at + n]
        out += np.float32(price) * weights[code] * (word[at:at + n] == word[:n])
    return out


def window_scores(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The kernel machine's value, without its offset, for the window that starts at each place."""
    total = np.concatenate(([0.0], np.cumsum(responses(letters, weights), dtype=np.float64)))
    ends = np.minimum(np.arange(len(letters)) + WINDOW, len(letters))
    return total[ends] - total[:-1]


def subsequences(window: np.ndarray) -> dict[int, float]:
    """The kernel's own features of a window: the price of each subsequence without a sign in it."""
    padded = np.concatenate((window, np.zeros(ORDER + GAPS, np.uint8))).tolist()
    out: dict[int, float] = {}
    for start in range(min(WINDOW, len(window))):
        for gaps, price in OFFSETS:
            at, code = start, padded[start]
            whole = code > 0
            for g in gaps:
                at += g + 1
                whole = whole and padded[at] > 0
                code = code * CLASSES + padded[at]
            if whole and BLANK not in padded[start + 1:at + 1]:
                out[code] = out.get(code, 0.0) + price
    return out


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of every letter sequence
    slope: float  # of the calibrated score
    middle: float

    def strongest(self, texts: list[str], table: np.ndarray) -> list[tuple[float, np.ndarray]]:
        """Each text's highest window value and that window."""
        out = []
        for text in texts:
            best, window = 0.0, np.empty(0, np.uint8)
            for at in range(0, len(text), BLOCK):
                letters = letters_of(text[max(0, at - 2 * WINDOW):at + BLOCK], table)
                if len(letters):
                    values = window_scores(letters, self.weights)
                    top = int(values.argmax())
                    if values[top] > best or not len(window):
                        best, window = float(values[top]), letters[top:top + WINDOW + ORDER + GAPS]
            out.append((best, window))
        return out

    def score(self, value: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (value - self.middle), -30, 30))))


def keyness(texts: list[str], toxic: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A first weight for each plain letter sequence: how much more often toxic texts hold it than clean ones."""
    counts = np.zeros((2, CLASSES ** ORDER), np.int32)
    for text, label in zip(texts, toxic):
        x = letters_of(text, table).astype(np.int32)
        codes = x[:max(0, len(x) - ORDER + 1)].copy()
        whole = codes > 0
        for i in range(1, ORDER):
            following = x[i:i + len(codes)]
            codes = codes * CLASSES + following
            whole &= (following > 0) & (following < BLANK)
        counts[int(label), np.unique(codes[whole])] += 1
    share = (counts + 0.5) / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 1)
    gain = np.log(share[1] / share[0])
    return np.where((counts[1] >= 2) & (gain > 1), gain * counts[1], 0).astype(np.float32)


def fit_machine(windows: list[np.ndarray], labels: np.ndarray, landmarks: int) -> tuple[np.ndarray, float]:
    """Weights of letter sequences, and the offset, of a linear SVM on Nyström features."""
    rows = [subsequences(w) for w in windows]
    toxic, clean = np.flatnonzero(labels), np.flatnonzero(~labels)
    chosen = [*toxic[:: max(1, len(toxic) * 3 // (2 * landmarks) + 1)], *clean[:: max(1, 3 * len(clean) // landmarks)]]
    chosen = [i for i in chosen if rows[i]][:2 * landmarks]
    columns = {c: k for k, c in enumerate(sorted({c for i in chosen for c in rows[i]}))}

    def dense(some: list[dict[int, float]]) -> np.ndarray:
        matrix = np.zeros((len(some), len(columns)), np.float32)
        for i, row in enumerate(some):
            for c, v in row.items():
                if c in columns:
                    matrix[i, columns[c]] = v
        return matrix

    marks = dense([rows[i] for i in chosen])
    marks /= np.maximum(np.linalg.norm(marks, axis=1, keepdims=True), 1e-9)
    kernel = np.concatenate([dense(rows[i:i + 500]) @ marks.T for i in range(0, len(rows), 500)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > FLOOR * values.max()
    lift = vectors[:, keep] / np.sqrt(values[keep])
    x = np.column_stack((kernel @ lift, np.ones(len(rows))))
    y = np.where(labels, 1.0, -1.0)
    cost = np.where(labels, len(clean) / max(1, len(toxic)), 1.0) * COST
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(x[inside].T @ a + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    weights = np.zeros(CLASSES ** ORDER, np.float32)
    weights[list(columns)] = marks.T @ lift @ w[:-1]
    return weights, float(w[-1])


def train(texts: list[str], toxic: np.ndarray, landmarks: int = 600, rounds: int = 4, seed: int = 5) -> ToxicityModel:
    """Fit on labelled texts. With only one label present, every text gets the same score for it."""
    table = letter_classes()
    if not toxic.any() or toxic.all():
        return ToxicityModel(np.zeros(CLASSES ** ORDER, np.float32), 1.0, -5.0 if len(toxic) and toxic.all() else 5.0)
    random = np.random.default_rng(seed)
    model = ToxicityModel(keyness(texts, toxic, table), 1.0, 0.0)
    clean_texts = [t for t, y in zip(texts, toxic) if not y]
    clean: list[np.ndarray] = []
    for text in clean_texts:
        letters = letters_of(text, table)
        clean += [letters[a:a + WINDOW + ORDER + GAPS] for a in random.integers(0, max(1, len(letters)), 2)]
    clean = [clean[i] for i in random.permutation(len(clean))[:3000]]
    for _ in range(rounds):
        found = [w for _, w in model.strongest([t for t, y in zip(texts, toxic) if y], table)]
        spread = []  # the same places with a sign inserted
        for w in found:
            at = int(random.integers(1, 4))
            spread.append(np.concatenate((w[:at], [0], w[at:])).astype(np.uint8))
        hard = sorted(model.strongest(clean_texts, table), key=lambda s: -s[0])[:1000]
        clean += [w for _, w in hard]
        windows = found + spread + clean
        weights, offset = fit_machine(windows, np.arange(len(windows)) < 2 * len(found), landmarks)
        model = ToxicityModel(weights, 1.0, -offset)
    values = np.array([v for v, _ in model.strongest(texts, table)])
    # The threshold with the fewest mistakes, those on clean texts counting more as they are many.
    order = np.argsort(values)
    missed = np.concatenate(([0], np.cumsum(toxic[order]))) / toxic.sum()
    alarms = np.concatenate(([(~toxic).sum()], (~toxic).sum() - np.cumsum(~toxic[order]))) / (~toxic).sum()
    cost = missed + 5 * alarms
    best = np.flatnonzero(cost == cost.min())[-1]
    edges = np.concatenate(([0.0], values[order], [values.max() + 1]))
    middle = float(edges[best:best + 2].mean())
    return ToxicityModel(weights, 4 / max(0.1, float(np.median(values[toxic])) - middle), middle)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_column: str, text_column: str,
                    label_column: str) -> tuple[list[str], np.ndarray]:
    """At most ``per_label`` texts of either label, chosen by a hash of the id."""
    known = labels.where(F.col(label_column).isin(0, 1)).groupBy(F.col(id_column).alias("_id")).agg(
        F.max(label_column).alias("_label"))
    chosen = [known.where(F.col("_label") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_label) for y in (0, 1)]
    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).where("_text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1])), "_id").select("_text", "_label").limit(4 * per_label).collect())
    rows.sort()
    return [r[0] for r in rows], np.array([r[1] == 1 for r in rows], bool)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1500, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Train on at most ``per_label`` texts of either label; null labels and texts are left out."""
    return train(*labelled_sample(docs, labels, per_label, id_column, text_column, label_column))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``: 0 to 1, from 0.5 on rather toxic. A null or empty text has the score of no insult."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.slope, model.middle))

    def start():
        table = letter_classes()
        return partial(score_texts, ToxicityModel(*shared.value), table)

    return docs.withColumn(column, text_function(start, "score double")(F.col(text_column)))


def score_texts(model: ToxicityModel, table: np.ndarray, texts: list[str]) -> list[float]:
    return [model.score(value) for value, _ in model.strongest(texts, table)]
