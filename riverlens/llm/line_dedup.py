"""Drop lines that many documents share, keeping each in one document.

Only hashes of lines are shuffled. They are range-partitioned by (line,
document) and sorted, so one pass over a partition sees each line's documents
in order, keeps the first and drops the rest. Because the document is part of
the range key, a line found in a third of all documents spreads over many
tasks; its totals come from a small table with at most two rows per partition.
The result is a compressed keep bitmap per document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from riverlens.llm.documents import BLANKS, DOC, HASH, ascii_lower, attach, replace_text, row_key
from riverlens.session import materialize

#: Stands for a null doc_id in the sort order: below every other id.
NO_ID = -(2**63)


def line_rows(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` characters: a 128-bit key hash, document, position."""
    lines = documents.select(*row_key(), F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    rows = lines.select(DOC, HASH, F.size("lines").alias("n_lines"), F.posexplode("lines").alias("pos", "line"))
    rows = rows.withColumn("line", F.trim("line", F.lit(BLANKS))).filter(F.char_length("line") >= min_chars)
    key = ascii_lower(F.col("line"))
    return rows.select(
        F.xxhash64(key).alias("h1"),
        F.xxhash64(F.lit("line"), key).alias("h2"),
        F.coalesce(DOC, F.lit(NO_ID)).alias(DOC),
        HASH,
        "n_lines",
        "pos",
    )


def _runs(h1: np.ndarray, h2: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each run of equal lines, the run of every row, and the number of documents per run."""
    new_line = np.ones(len(h1), bool)
    new_line[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
    new_doc = new_line.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    starts = np.flatnonzero(new_line)
    return starts, np.cumsum(new_line) - 1, np.add.reduceat(new_doc.astype(np.int64), starts)


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def border_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and largest document of the first and last line of a sorted partition."""
    kept: list[list[int]] = []  # the first and the last run so far: h1, h2, documents, largest, last seen document
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = _columns(batch)[:3]
        starts, _, n_docs = _runs(h1, h2, doc)
        ends = np.append(starts[1:], len(h1)) - 1
        runs = [[int(h1[starts[i]]), int(h2[starts[i]]), int(n_docs[i]), int(doc[starts[i]]), int(doc[ends[i]])] for i in sorted({0, len(starts) - 1})]
        if kept and kept[-1][:2] == runs[0][:2]:
            again = kept[-1][4] == runs[0][3]
            kept[-1][2] += runs[0][2] - again
            kept[-1][4] = runs[0][4]
            runs = runs[1:]
        kept = (kept + runs)[:1] + (kept + runs)[1:][-1:]
    yield pa.RecordBatch.from_pydict(
        {n: pa.array([r[i] for r in kept], pa.int64()) for i, n in enumerate(("h1", "h2", "n_docs", "largest"))}
    )


def dropped_lines(borders: dict[tuple[int, int], tuple[int, int]], min_docs: int):
    """A function over sorted partitions that yields the lines to drop.

    ``borders`` has the totals of lines that several partitions share.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] | None = None  # rows of a line not yet seen in enough documents
        decided: tuple[int, int, int] | None = None  # a line that is dropped, and the document that keeps it
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = _columns(batch)
            if waiting is not None:
                cols = [np.concatenate(x) for x in zip(waiting, cols)]
            h1, h2, doc = cols[:3]
            starts, run, n_docs = _runs(h1, h2, doc)
            keeper = doc[starts].copy()
            for i in {0, len(starts) - 1}:
                key = (int(h1[starts[i]]), int(h2[starts[i]]))
                if key in borders:
                    n_docs[i], keeper[i] = borders[key]
                elif decided and decided[:2] == key:
                    n_docs[i], keeper[i] = min_docs, decided[2]
            last = starts[-1]
            waiting = [c[last:] for c in cols] if n_docs[-1] < min_docs else None
            decided = None if waiting else (int(h1[last]), int(h2[last]), int(keeper[-1]))
            drop = (n_docs[run] >= min_docs) & (doc != keeper[run])
            yield pa.RecordBatch.from_arrays([pa.array(c[drop]) for c in cols[2:]], names=batch.schema.names[2:])

    return stream


@F.pandas_udf(BinaryType())
def keep_bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    """A zlib-compressed bitmap with a 1 for each line that stays."""

    def pack(n: int, positions: np.ndarray) -> bytes:
        keep = np.ones(n, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, p) for n, p in zip(n_lines, dropped)], dtype=object)


@F.pandas_udf(StringType())
def kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def keep(t: str | None, b: bytes | None) -> str | None:
        if t is None or b is None:
            return None
        lines = t.split("\n")
        flags = np.unpackbits(np.frombuffer(zlib.decompress(b), np.uint8), count=len(lines))
        return "\n".join([x for x, f in zip(lines, flags.tolist()) if f])

    return pd.Series([keep(t, b) for t, b in zip(text, bitmap)], dtype=object)


def keep_bitmaps(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines that stay, for the documents that lose lines.

    A line counts by its key: the line without ASCII white space at its ends,
    A-Z in lower case. A key of ``min_chars`` characters or more that at least
    ``min_docs`` documents hold stays only in the document with the largest
    ``doc_id``, there as often as it occurs. Rows with one ``doc_id`` count as
    one document; a null ``doc_id`` ranks below all others; null text is one
    empty line. Columns: ``row_key`` of the document, n_lines, n_dropped, keep_bitmap.
    """
    rows = line_rows(documents, min_chars)
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("h1"), F.col("h2"), F.col(DOC).desc()]
    # Written once: range bounds are sampled, and both passes must see the same partitions.
    rows = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order, HASH, "pos"))
    shared = (
        rows.mapInArrow(border_totals, "h1 long, h2 long, n_docs long, largest long")
        .groupBy("h1", "h2")
        .agg(F.sum("n_docs").alias("n_docs"), F.max("largest").alias("largest"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .collect()  # at most two lines per partition
    )
    borders = {(r.h1, r.h2): (r.n_docs, r.largest) for r in shared}
    dropped = rows.mapInArrow(dropped_lines(borders, min_docs), f"{DOC} long, {HASH} long, n_lines int, pos int")
    per_doc = dropped.groupBy(DOC, HASH, "n_lines").agg(F.collect_set("pos").alias("dropped"))
    return per_doc.select(
        F.when(F.col(DOC) != NO_ID, F.col(DOC)).alias(DOC),
        HASH,
        F.size("dropped").cast("long").alias("n_dropped"),
        keep_bitmap("n_lines", "dropped").alias("keep_bitmap"),
    )


def line_dedup(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """All document rows, with the text that stays in ``kept_text`` and the columns n_lines and n_dropped.

    See ``keep_bitmaps`` for the rule. Existing columns of these three names are replaced.
    """
    documents = documents.drop("kept_text", "n_lines", "n_dropped", "keep_bitmap")
    rows = attach(documents, keep_bitmaps(documents, min_chars, min_docs))
    text = F.coalesce("text", F.lit(""))
    changed = kept_lines(F.when(F.col("keep_bitmap").isNotNull(), text), F.col("keep_bitmap"))
    return rows.select(
        *[F.col(f"`{c}`") for c in documents.columns],
        F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0).cast("long")).alias("n_dropped"),
        F.coalesce(changed, text).alias("kept_text"),
    )


def without_shared_lines(documents: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents with shared lines removed from their texts; columns as given."""
    bitmaps = keep_bitmaps(documents, min_chars, min_docs).select(DOC, HASH, F.col("keep_bitmap").alias("__bitmap"))
    rows, text = attach(documents, bitmaps), F.coalesce("text", F.lit(""))
    changed = kept_lines(F.when(F.col("__bitmap").isNotNull(), text), F.col("__bitmap"))
    return replace_text(rows, F.coalesce(changed, text), documents.schema)
