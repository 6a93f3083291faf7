"""Identify the language of texts word by word, with character n-grams for unseen words.

A known word votes with its log frequency in each language. An unseen word is
spelled out: each position takes the longest n-gram that ends there and was
seen in training.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.session import materialize

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 4
#: Unseen words whose votes a task remembers before it starts over.
CACHE_WORDS = 500_000


@dataclass
class Model:
    """Log frequencies: one value per language for each known word and n-gram."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    unseen: tuple[float, ...]

    def spell(self, word: str) -> tuple[float, ...]:
        """Votes for an unseen word: the mean over its characters of the longest known n-gram that ends there."""
        marked, known, rows = f"<{word}>", self.grams, []
        for end in range(2, len(marked) + 1):
            for start in range(max(0, end - LONGEST), end):
                if votes := known.get(marked[start:end]):
                    rows.append(votes)
                    break
            else:
                rows.append(self.unseen)
        return tuple([s / len(rows) for s in map(sum, zip(*rows))])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of their n-grams per language; in an n-gram < and > are the word's ends."""
    for batch in batches:
        words, grams = Counter(), Counter()
        for language, text in zip(*(c.to_pylist() for c in batch.columns)):
            words.update((language, w) for w in WORD.findall(text.lower()))
        for (language, word), times in words.items():
            marked = f"<{word}>"
            for n in range(1, LONGEST + 1):
                for i in range(max(0, 2 - n), len(marked) - n + 1):
                    grams[language, marked[i : i + n]] += times
        keys = [*words, *grams]
        kind = [True] * len(words) + [False] * len(grams)
        columns = [kind, [k[0] for k in keys], [k[1] for k in keys], [*words.values(), *grams.values()]]
        types = (pa.bool_(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["is_word", "lang", "part", "n"])


def _log_shares(counts: list[tuple[str, list[int]]]) -> tuple[dict[str, tuple[float, ...]], tuple[float, ...]]:
    """Add-one smoothed log frequencies per language, and those of a part that was never seen."""
    table = np.array([n for _, n in counts], float).reshape(len(counts), -1) + 1
    sums = table.sum(0) + 1
    return dict(zip([k for k, _ in counts], map(tuple, np.log(table / sums).tolist()))), tuple((-np.log(sums)).tolist())


def train(labelled: DataFrame, per_language: int = 500, max_words: int = 50_000, max_grams: int = 50_000) -> Model:
    """Fit on a bounded sample: about ``per_language`` different texts of each ``lang``, drawn by their hash.

    Rows without text or lang teach nothing. The most frequent ``max_words``
    words and ``max_grams`` n-grams make up the model, which every task receives.
    """
    rows = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    totals = {r["lang"]: r["count"] for r in rows.select("lang", "draw").distinct().groupBy("lang").count().collect()}  # one row per language
    languages = sorted(totals)
    if not totals:
        return Model([], {}, {}, ())
    # The hash is uniform, so a threshold draws the sample without sorting the corpus.
    drawn = F.lit(False)
    for name, n in totals.items():
        limit = min(2**63 - 1, int(-(2**63) + 2**64 * min(1.0, per_language / n)))
        drawn = drawn | ((F.col("lang") == name) & (F.col("draw") <= limit))
    parts = rows.filter(drawn).dropDuplicates(["lang", "draw"]).select("lang", "text").mapInArrow(_parts, "is_word boolean, lang string, part string, n long")
    per_part = parts.groupBy("is_word", "part").agg(*[F.sum(F.when(F.col("lang") == g, F.col("n")).otherwise(0)).alias(f"n{i}") for i, g in enumerate(languages)])
    per_part = materialize(per_part.withColumn("total", sum(F.col(f"n{i}") for i in range(len(languages)))))

    def most(is_word: bool, keep: int) -> list[tuple[str, list[int]]]:
        top = per_part.filter(F.col("is_word") == is_word).orderBy(F.desc("total"), "part").limit(keep)
        return [(r[1], list(r[2:-1])) for r in top.collect()]

    words, _ = _log_shares(most(True, max_words))
    grams, unseen = _log_shares(most(False, max_grams))
    return Model(languages, words, grams, unseen)


def predictor(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled: dict[str, tuple[float, ...]] = {}
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(1).to_pylist():
                words = Counter(WORD.findall((text or "").lower()))
                # Fractions and circled digits count as word characters, but are no letters.
                if not model.languages or not any(any(map(str.isalpha, w)) for w in words):
                    languages.append("und")
                    scores.append(0.0)
                    continue
                if len(spelled) > CACHE_WORDS:
                    spelled.clear()
                votes = []
                for w in words:
                    v = model.words.get(w)
                    if v is None:
                        v = spelled.get(w)
                        if v is None:
                            v = spelled[w] = model.spell(w)
                    votes.append(v)
                total = np.fromiter(words.values(), float, len(words)) @ np.array(votes)
                odds = np.exp(total - total.max())
                languages.append(model.languages[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    return run


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score of every document row.

    The score is the share of the best language's likelihood. A null text, a
    text without letters and any text under an untrained model are ``und`` with score 0.
    """
    return documents.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(predictor(model), "doc_id long, lang_pred string, score double")
