"""Score texts for toxicity with a subsequence string-kernel support vector machine.

The kernel compares two words by the letter triples they share in order, gaps
allowed at a price, so ``idiot`` still resembles ``idxiot`` or ``i.d.i.o.t``.
Landmarks, the words and stems most typical of toxic training texts, span the
feature space (Nystroem): a text is described by how much of each landmark its
closest word contains and by how dense such words are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Price of each letter that a triple spans beyond its first, and the widest step between its letters.
DECAY, STEP = 0.5, 3
STEPS = [(a, b) for a in range(1, STEP + 1) for b in range(1, STEP + 1)]
#: Similarities below this count as none.
FLOOR = 0.4
#: One close word in so many makes a long text dense; partial matches count by this power.
DENSE, SHARPEN = 50, 8
#: Digits and signs that stand for letters.
LOOKALIKES = dict(zip("013457@$", "oieastas"))
#: Words spelled with blanks between their letters.
SPACED = re.compile(r"(?<!\S)(?:\S[ \t]+){3,}\S(?!\S)")
#: Landmarks are whole words or their first letters, so many.
STEM_LETTERS = (4, 5, 6, 7, 8)
SIGNS = ".,;:!?\"'()|"
ALPHABET = 64
#: Code of each ASCII sign: a to z from 1, the last for a word's beginning, 0 for what is dropped.
ASCII_CODES = np.array([ord(x) - 96 if "a" <= (x := LOOKALIKES.get(chr(i), chr(i))) <= "z" else 0 for i in range(128)])
ASCII_CODES[10] = ALPHABET - 1
CACHE_WORDS = 1_000_000


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of all words in a row, coded from 1, and the word that each belongs to.

    Each word begins with a mark of its own, so that beginnings count.
    Look-alikes become letters; other ASCII signs are dropped.
    """
    signs = np.frombuffer(("\n" + "\n".join(words)).encode("utf-32-le"), "<u4")
    codes = np.where(signs < 128, ASCII_CODES[np.minimum(signs, 127)], 27 + signs % (ALPHABET - 28))
    keep = codes > 0
    return codes[keep], np.cumsum(signs == 10)[keep] - 1


def triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps between three letters: the triples, their words in ascending order, their weight."""
    code, word = letters(words)
    for a, b in STEPS:
        n = len(code) - a - b
        if n > 0:
            inside = word[:n] == word[a + b :]
            key = (code[:n] * ALPHABET + code[a : n + a]) * ALPHABET + code[a + b :]
            yield key[inside], word[:n][inside], DECAY ** (a + b)


def words_of(text: str | None) -> list[str]:
    """Lower-case words; words spelled with blanks follow as one word each."""
    text = (text or "").lower()
    return text.split() + ["".join(s.split()) for s in SPACED.findall(text)]


class Landmarks:
    """How much of each landmark string a word or text contains, from 0 to 1."""

    def __init__(self, names: list[str]):
        found = list(triples(names))
        keys = np.unique(np.concatenate([k for k, _, _ in found]))
        self.row = np.full(ALPHABET**3, -1, np.int32)
        self.row[keys] = np.arange(len(keys))
        self.table = np.zeros((len(keys), len(names)))
        for key, word, weight in found:
            np.add.at(self.table, (self.row[key], word), weight)
        self.table = self.table.astype(np.float32)
        self.sizes = (self.table**2).sum(0)
        self.known: dict[str, np.ndarray | None] = {}

    def gram(self) -> np.ndarray:
        """The kernel between landmarks, of unit length each."""
        return self.table.T @ self.table / np.sqrt(np.outer(self.sizes, self.sizes))

    def _learn(self, words: list[str]) -> None:
        near = np.zeros((len(words), len(self.sizes)), np.float32)
        for key, word, weight in triples(words):
            row = self.row[key]
            hit = row >= 0
            word = word[hit]
            if len(word):
                starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
                near[word[starts]] += np.float32(weight) * np.add.reduceat(self.table[row[hit]], starts)
        near = np.minimum(near / self.sizes, 1.0)
        near[near < FLOOR] = 0
        self.known.update(dict.fromkeys(words))
        self.known.update((words[i], near[i]) for i in np.flatnonzero(near.any(1)).tolist())

    def describe(self, texts: list[str | None]) -> np.ndarray:
        """For each text, how much of every landmark its closest word contains, then how dense such words are."""
        words = [words_of(t) for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known.clear()
            new = set().union(*words)
        if new:
            self._learn(list(new))
        n = len(self.sizes)
        out = np.zeros((len(texts), 2 * n))
        for i, own in enumerate(words):
            close = [v for v in map(self.known.__getitem__, own) if v is not None]
            if close:
                near = np.array(close)
                out[i, :n] = near.max(0)
                out[i, n:] = np.minimum((near**SHARPEN).sum(0) * DENSE / (len(own) + DENSE), 1.0)
        return out


@dataclass
class Model:
    """A linear rule over the landmark similarities; no landmarks: every text scores ``bias``."""

    landmarks: list[str]
    weights: np.ndarray
    bias: float


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Weights of a linear support vector machine (hinge loss), by dual coordinate ascent; y is -1 or 1."""
    weights, alpha, sizes = np.zeros(x.shape[1]), np.zeros(len(x)), (x * x).sum(1)
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / sizes[i], 0.0), cost)
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights


def draw_labels(labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """About ``per_class`` rows of each ``toxic`` value, drawn by a hash of ``doc_id``: few enough to broadcast."""
    labels = labels.filter("toxic in (0, 1)")
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = F.lit(False)
    for value, n in totals.items():
        limit = min(2**63 - 1, int(-(2**63) + 2**64 * min(1.0, per_class / n)))
        drawn = drawn | ((F.col("toxic") == value) & (F.xxhash64("doc_id") <= limit))
    return labels.filter(drawn)


def train(labelled: DataFrame, per_class: int = 2000, landmarks: int = 48, least_texts: int = 3) -> Model:
    """Fit on a bounded sample: about ``per_class`` texts of each ``toxic`` value, drawn by a hash of their text.

    Rows with a null text or label teach nothing. Landmarks are words and
    beginnings of words that at least ``least_texts`` toxic texts of the sample
    hold, five times as often as the others; none contains another.
    """
    rows = labelled.filter("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("draw"))
    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    drawn = F.lit(False)
    for value, n in totals.items():
        limit = min(2**63 - 1, int(-(2**63) + 2**64 * min(1.0, per_class / n)))
        drawn = drawn | ((F.col("toxic") == value) & (F.col("draw") <= limit))
    sample = rows.filter(drawn).select("text", "toxic")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                own = {w.strip(SIGNS) for w in words_of(text)}
                own = sorted({w[:n] for w in own for n in (*STEM_LETTERS, len(w)) if len(w) >= STEM_LETTERS[0]})
                yield pa.RecordBatch.from_pydict({"stem": pa.array(own, pa.string()), "toxic": pa.array([toxic] * len(own), pa.int32())})

    counts = sample.mapInArrow(beginnings, "stem string, toxic int").groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    n_bad, n_good = (max(1, min(totals.get(v, 0), per_class)) for v in (1, 0))
    bad, good = F.col("bad") / n_bad, F.col("good") / n_good
    typical = (bad - good) / F.sqrt(bad / n_bad + (good + 1 / n_good) / n_good)
    top = counts.filter((F.col("bad") >= least_texts) & (bad > 5 * good)).orderBy(typical.desc(), F.length("stem").desc(), "stem").limit(50 * landmarks)
    names: list[str] = []
    for stem in (r["stem"] for r in top.collect()):
        if len(names) < landmarks and not any(stem in n or n in stem for n in names):
            names.append(stem)
    if not names or len(totals) < 2:
        return Model([], np.zeros(0), -1.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space = Landmarks(names)
        for batch in batches:
            x = space.describe(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(x.tolist(), pa.list_(pa.float64()))], names=["toxic", "x"])

    table = sample.mapInArrow(features, "toxic int, x array<double>").orderBy("toxic", "x").toArrow()
    x = np.array(table.column("x").to_pylist())
    # Nystroem: in these coordinates the inner product of two texts is the kernel seen through the landmarks.
    values, vectors = np.linalg.eigh(Landmarks(names).gram() + 0.1 * np.eye(len(names)))
    scale = np.kron(np.eye(2), vectors @ np.diag(values**-0.5) @ vectors.T)
    weights = fit_svm(np.hstack([x @ scale, np.ones((len(x), 1))]), np.where(table.column("toxic").to_numpy() > 0, 1.0, -1.0))
    return Model(names, scale @ weights[:-1], float(weights[-1]))


def score(documents: DataFrame, model: Model, name: str = "toxicity") -> DataFrame:
    """All document rows with a column ``name`` from 0 to 1; from 0.5 on a text counts as toxic.

    A null or empty text is scored like one without any suspicious word. An
    existing column of that name is replaced.
    """
    documents = documents.drop(name)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        space = Landmarks(model.landmarks) if model.landmarks else None
        for batch in texts:
            margins = [np.zeros(0)]
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256).to_pylist()
                margins.append((space.describe(part) @ model.weights if space else np.zeros(len(part))) + model.bias)
            yield pa.array(1 / (1 + np.exp(-2 * np.concatenate(margins))))

    return documents.withColumn(name, F.arrow_udf(run, "double")("text"))
