"""Pack tokenised documents into training sequences of one length without padding.

Each task packs the documents it reads, so no token is shuffled. A document
longer than a window fills whole windows; what is left of each document is
combined: short length combinations that fill a window exactly are enumerated,
a non-negative least squares fit says how often each should be used for the
lengths at hand, and the rounded counts are carried out. The remaining pieces
are laid end to end and cut at window borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from riverlens.llm.token_ids import word_encoder

#: Tokens a task holds before it packs them: four bytes each.
CHUNK_TOKENS = 16_000_000
#: How many second lengths are tried with each first length in combinations of three.
GRID = 32
FIT_STEPS = 60

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of two or three present lengths that sum to ``window``; a pair has 0 as its third."""
    present = np.flatnonzero(histogram)
    first, second = np.meshgrid(present, np.unique(np.linspace(0, window // 2, GRID + 1).astype(int)), indexing="ij")
    first, second = first.ravel(), second.ravel()
    third = window - first - second
    fits = (third > 0) & (histogram[np.maximum(third, 0)] > 0) & ((second == 0) | (histogram[second] > 0))
    rows = np.stack([first, second, third], 1)[fits]
    return np.unique(np.sort(rows, 1)[:, ::-1], axis=0)


def repeat_counts(rows: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative x that brings the lengths used by x times each row close to the histogram.

    Multiplicative updates keep x non-negative and lower the squared error in every step.
    """
    wanted = histogram.astype(float)
    wanted[0] = 0  # the filler of pairs
    pull = wanted[rows].sum(1)
    x = np.ones(len(rows))
    for _ in range(steps):
        used = np.bincount(rows.ravel(), np.repeat(x, rows.shape[1]), len(wanted))
        used[0] = 0
        x *= pull / np.maximum(used[rows].sum(1), 1e-12)
    return x


def place(sizes: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Places for documents of the given sizes: (document, start, length, sequence, offset), sequences from 0.

    Every sequence is full but for those that end the list, whose lengths are
    powers of two: what is left at the end is cut so that nothing needs padding.
    """
    full, rest = sizes // window, sizes % window
    out = [(d, k * window, window, 0, 0) for d, n in enumerate(full.tolist()) for k in range(n)]
    out = [(d, s, n, i, 0) for i, (d, s, n, _, _) in enumerate(out)]
    sequence = len(out)

    by_length: dict[int, list[int]] = {}
    for d in np.flatnonzero(rest).tolist():
        by_length.setdefault(int(rest[d]), []).append(d)
    histogram = np.bincount(rest, minlength=window)
    histogram[0] = 0
    rows = combinations(histogram, window)
    counts = np.rint(repeat_counts(rows, histogram)).astype(int) if len(rows) else np.zeros(0, int)
    for i in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].tolist():
        lengths = [n for n in rows[i].tolist() if n]
        for _ in range(min(int(counts[i]), *(len(by_length.get(n, ())) // lengths.count(n) for n in lengths))):
            offset = 0
            for n in lengths:
                d = by_length[n].pop()
                out.append((d, int(full[d]) * window, n, sequence, offset))
                offset += n
            sequence += 1

    left = [(d, n) for n in sorted(by_length, reverse=True) for d in by_length[n]]
    total = sum(n for _, n in left)
    borders = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if total % window >> b & 1]
    room = offset = at = 0
    for d, n in left:
        start = int(full[d]) * window
        while n:
            if not room:
                room, offset, sequence, at = borders[at], 0, sequence + bool(at), at + 1
            take = min(n, room)
            out.append((d, start, take, sequence, offset))
            start, n, room, offset = start + take, n - take, room - take, offset + take
    return out


def packer(tokenizer: str, window: int, end_id: int, chunk_tokens: int):
    """A function over batches of (doc_id, text) that yields packed pieces."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        docs: list[int | None] = []
        ids: list[bytes] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            places = place(sizes, window)
            for i in range(0, len(places), 4096):
                rows = [(docs[d], s, n, int(sizes[d]), first + q, o, ids[d][4 * s : 4 * (s + n)]) for d, s, n, q, o in places[i : i + 4096]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECES.types)], schema=PIECES)
            first += max((p[3] for p in places), default=-1) + 1
            docs.clear()
            ids.clear()

        held = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                docs += part.column(0).to_pylist()
                new = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                ids += new
                held += sum(map(len, new)) // 4
                if held >= chunk_tokens:
                    yield from packed()
                    held = 0
        yield from packed()

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, chunk_tokens: int = CHUNK_TOKENS) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, doc_tokens, sequence_id, offset, ids.

    ``tokenizer`` is the path of a tokenizers JSON file that drops white space.
    Each document is its token ids and ``end_id`` (a null or empty text:
    ``end_id`` alone), and each id lies in exactly one piece. ``ids`` holds the
    piece's ids as little-endian 32-bit integers. Sequences are full, except
    that each chunk of ``chunk_tokens`` may end in a few whose length is a
    power of two. Every row is packed, repeated rows and null ids included.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return rows.mapInArrow(packer(content, window, end_id, chunk_tokens), "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
