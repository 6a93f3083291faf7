"""Remove passages that an earlier document holds, byte by byte and across the whole corpus.

Every string of ``length`` bytes is ruled by its anchor, the 12 bytes in it with
the smallest hash, so equal strings have equal anchors. Neighbouring strings
with one anchor travel together as one stretch of text to the bucket of that
anchor. There, stretches whose anchor only one document has are set aside, and
the suffixes of the others are sorted by their first ``length`` bytes: equal
neighbours in this suffix array are the repeats. Of stretches that are equal
within a task only those of the smallest document travel, so a passage that a
third of all documents share sends one stretch per task.

An anchor within a common phrase has many different stretches. The strings of
such crowded anchors travel one by one instead, each to where its own bytes
send it, so no task's share depends on how common a phrase is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.llm.documents import DOC, HASH
from riverlens.session import materialize

KMER = 12
#: Bytes of text that a task cuts up at once, and bytes of text per bucket.
CHUNK_BYTES, BUCKET_BYTES = 2_000_000, 8_000_000
#: Stretches of a crowded anchor that are counted, on average; the others are estimated from them.
COUNTED = 200
#: Strings that a task sorts at once, give or take those of one anchor.
SORTED = 500_000
#: Rows that a task hands over at once.
BATCH_ROWS = 50_000
NO_ID = -(2**63)
SPANS = f"{DOC} long, {HASH} long, start long, stop long"


def stretches(text: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First byte, end, anchor place and anchor hash of each stretch; texts lie end to end, ``ends`` apart.

    In a run of one character only the first string counts; the others equal it.
    """
    padded = text + bytes(length + KMER)
    words = np.ndarray((len(text) + KMER,), "<u8", padded, strides=(1,))
    mixed = words[: len(text)] * np.uint64(0x9E3779B97F4A7C15) ^ (words[KMER - 8 : len(text) + KMER - 8] + np.uint64(0x7F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    low = mixed << np.uint64(32) | np.arange(len(text), dtype=np.uint64)  # ties go to the first place
    reach, wanted = 1, length - KMER + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    place = np.arange(len(low))
    inside = place + length <= ends[np.searchsorted(ends, place, "right")] if len(low) else np.zeros(0, bool)
    if len(low):
        data = np.frombuffer(text, np.uint8)
        same = np.cumsum(np.append([0, 0], data[1:] == data[:-1]), dtype=np.int64)  # up to each byte, those that equal the one before
        run = same[length:] - same[:-length] == length
        again = np.append(run, np.zeros(len(low) - len(run), bool))
        again[ends[ends < len(low)]] = False  # a text's first string has none before it
        inside &= ~again
    place, anchor = place[inside], (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    if not len(place):
        return place, place, place, place
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (place[1:] != place[:-1] + 1)))
    last = np.append(new[1:], len(place)) - 1
    return place[new], place[last] + length, anchor[new], mixed[anchor[new]].astype(np.int64)


def _spans(doc, row, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(x, np.int64)) for x in (doc, row, start, stop)], names=[DOC, HASH, "start", "stop"])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Documents of about ``CHUNK_BYTES`` together, the smallest first."""
    docs, held = [], 0
    for batch in batches:
        for doc, row, text in zip(*batch.columns):
            docs.append((doc.as_py(), row.as_py(), (text.as_py() or "").encode()))
            held += len(docs[-1][2])
            if held >= CHUNK_BYTES:
                yield sorted(docs, key=lambda d: d[:2])
                docs, held = [], 0
    if docs:
        yield sorted(docs, key=lambda d: d[:2])


def crowded_anchors(rows: DataFrame, length: int, most: int) -> np.ndarray:
    """Hashes of the anchors with over ``most`` stretches, about; equal ones of a task count once."""
    share = min(1.0, COUNTED / most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _chunks(batches):
            text = b"".join(d[2] for d in docs)
            first, stop, _, key = stretches(text, np.cumsum([len(d[2]) for d in docs]), length)
            # Drawn by their bytes and the chunk, so that equal stretches are drawn together here but not everywhere.
            words = np.ndarray((len(text) + 1,), "<u8", text + bytes(8), strides=(1,))
            mixed = (words[first] ^ words[stop - 8] * np.uint64(0x9E3779B97F4A7C15) ^ key.astype(np.uint64) ^ np.uint64(docs[0][0] % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) >> np.uint64(11)
            drawn = mixed < np.uint64(share * 2**53)
            keys, n = np.unique(np.unique(np.stack([key[drawn], mixed[drawn].astype(np.int64)]), axis=1)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(n, pa.int64())], names=["key", "n"])

    counts = rows.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.array(sorted(r["key"] for r in counts.filter(F.col("n") > share * most).select("key").collect()), np.int64)


def crowded_spans(rows: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """The spans of crowded anchors which a smaller document holds too."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _chunks(batches):
            text, ends = b"".join(d[2] for d in docs), np.cumsum([len(d[2]) for d in docs])
            first, stop, _, key = stretches(text, ends, length)
            own = np.isin(key, crowded)
            if not own.any():
                continue
            first, n = first[own], (stop - first)[own] - length + 1
            place = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
            windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)[place]
            _, least, group = np.unique(windows.view(f"V{length}").ravel(), return_index=True, return_inverse=True)
            of = np.searchsorted(ends, place, "right")
            ids, hashes = (np.array([d[i] for d in docs], np.int64) for i in (0, 1))
            done = ids[of[least]][group] < ids[of]  # a smaller document of this chunk has it
            start = place - np.append(0, ends)[of]
            string = pa.array([None if d else w.tobytes() for d, w in zip(done.tolist(), windows)], pa.binary())
            batch = pa.RecordBatch.from_arrays([string, *(pa.array(x, pa.int64()) for x in (ids[of], hashes[of], start))], names=["string", DOC, HASH, "start"])
            for at in range(0, len(place), BATCH_ROWS):
                yield batch.slice(at, BATCH_ROWS)

    found = materialize(rows.mapInArrow(strings, f"string binary, {DOC} long, {HASH} long, start long"))
    least = found.filter("string is not null").groupBy("string").agg(F.min(DOC).alias("least"))
    repeated = found.join(least, "string").filter(F.col(DOC) > F.col("least")).union(found.filter("string is null").withColumn("least", F.lit(NO_ID)))
    return repeated.select(DOC, HASH, "start", (F.col("start") + length).alias("stop"))


def cutter(length: int, buckets: int, crowded: np.ndarray):
    """Yield (bucket, blob): stretches for a bucket, packed, without those of crowded anchors; blobs of finished spans have bucket numbers too."""

    def cut(docs: list[tuple[int, int, bytes]]) -> Iterator[tuple[int, bytes]]:
        text, ends = b"".join(d[2] for d in docs), np.cumsum([len(d[2]) for d in docs])
        found = stretches(text, ends, length)
        first, stop, anchor, key = (x[~np.isin(found[3], crowded)] for x in found) if len(crowded) else found
        of = np.searchsorted(ends, first, "right")
        ids, rows = (np.array([d[i] for d in docs], np.int64) for i in (0, 1))
        seen: dict[bytes, int] = {}  # the smallest document meets a stretch first
        packer = zstandard.ZstdCompressor(level=6)
        owner = np.array([seen.setdefault(text[a:b], d) for a, b, d in zip(first.tolist(), stop.tolist(), of.tolist())], np.int64)
        repeated = ids[owner] < ids[of] if len(of) else np.zeros(0, bool)
        begin = first - np.append(0, ends)[of]
        for into, which, done in ((key % buckets, ~repeated, 0), (of % buckets, repeated, 1)):
            own = np.flatnonzero(which)
            own = own[np.argsort(into[own], kind="stable")]
            for part in np.split(own, np.flatnonzero(np.diff(into[own])) + 1):
                if len(part):
                    docs_here, number = np.unique(of[part], return_inverse=True)
                    strings = [] if done else [text[a:b] for a, b in zip(first[part].tolist(), stop[part].tolist())]
                    columns = (begin[part], number, (stop - first)[part], (anchor - first)[part])
                    head = np.array([done, len(part), len(docs_here)], np.int64)
                    parts = [head, ids[docs_here], rows[docs_here].astype("<u2"), *(c.astype("<u4") for c in columns)]
                    yield int(into[part[0]]), packer.compress(b"".join([*(x.tobytes() for x in parts), *strings]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in _chunks(batches):
            for bucket, blob in cut(docs):
                yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int64()), "blob": pa.array([blob], pa.binary())})

    return run


def repeats(length: int):
    """A function over one bucket that yields the spans which a smaller document holds too."""

    def find(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, texts = [], []
        for batch in batches:
            for blob in batch.column("blob"):
                data = zstandard.decompress(blob.as_py())
                done, n, m = np.frombuffer(data, np.int64, 3)
                ids, rows = np.frombuffer(data, np.int64, m, 24), np.frombuffer(data, "<u2", m, 24 + 8 * m)
                begin, number, size, anchor = np.frombuffer(data, "<u4", 4 * n, 24 + 10 * m).reshape(4, n).astype(np.int64)
                if done:
                    yield _spans(ids[number], rows[number], begin, begin + size)
                else:
                    tables.append(np.stack([ids[number], rows[number], begin, size, anchor]))
                    texts.append(data[24 + 10 * m + 16 * n :])
        if not tables:
            return
        doc, row, begin, size, anchor = np.concatenate(tables, 1)
        text = np.frombuffer(b"".join(texts) + bytes(length), np.uint8)
        first = np.cumsum(size) - size

        def ranks(places: np.ndarray, width: int) -> np.ndarray:
            strings = np.lib.stride_tricks.sliding_window_view(text, width)[places]
            return np.unique(np.ascontiguousarray(strings).view(f"V{width}").ravel(), return_inverse=True)[1]

        # Stretches whose anchor no other document has hold no repeat.
        group = ranks(first + anchor, KMER)
        least, most = np.full(group.max() + 1, 2**63 - 1), np.full(group.max() + 1, NO_ID)
        np.minimum.at(least, group, doc)
        np.maximum.at(most, group, doc)
        shared = np.flatnonzero(least[group] < most[group])
        if not len(shared):
            return
        # Equal strings have one anchor, so anchors can be sorted a few at a time.
        shared = shared[np.argsort(group[shared], kind="stable")]
        before = np.cumsum(size[shared] - length + 1)[np.searchsorted(group[shared], group[shared])]
        for part in np.split(shared, np.flatnonzero(np.diff(before // SORTED)) + 1):
            part.sort()
            n = size[part] - length + 1
            of = np.repeat(part, n)
            place = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
            string = ranks(first[of] + place, length)
            least = np.full(string.max() + 1, 2**63 - 1)
            np.minimum.at(least, string, doc[of])
            hit = np.flatnonzero(least[string] < doc[of])
            if len(hit):
                new = np.flatnonzero(np.append(True, (of[hit][1:] != of[hit][:-1]) | (np.diff(place[hit]) != 1)))
                a, b = hit[new], hit[np.append(new[1:], len(hit)) - 1]
                yield _spans(doc[of[a]], row[of[a]], begin[of[a]] + place[a], begin[of[a]] + place[b] + length)

    return find


def passage_dedup(documents: DataFrame, length: int = 50, most_stretches: int = 50_000) -> DataFrame:
    """One row per document row: doc_id, n_bytes, n_removed, n_spans, kept (the bytes that stay).

    A byte goes if it lies in a string of ``length`` bytes that also starts in
    a document with a smaller ``doc_id``; texts are judged as given, in UTF-8,
    and no string spans two documents. A null text is empty; a null ``doc_id``
    ranks below all others, and rows that share an id do not affect each other.
    Anchors with over ``most_stretches`` stretches count as crowded; the result is the same.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // BUCKET_BYTES + 1)
    documents = documents.select("doc_id", "text")
    # Two bytes of the text's hash tell apart rows that share an id; they travel with every stretch.
    short = F.xxhash64("text").bitwiseAND(F.lit(0xFFFF))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias(DOC), short.alias(HASH), "text")
    crowded = crowded_anchors(rows, length, most_stretches)
    blobs = rows.mapInArrow(cutter(length, buckets, crowded), "bucket long, blob binary")
    spans = blobs.groupBy("bucket").applyInArrow(repeats(length), SPANS)
    if len(crowded):
        spans = spans.union(crowded_spans(rows, length, crowded))
    spans = spans.withColumn(DOC, F.when(F.col(DOC) != NO_ID, F.col(DOC)))
    per_doc = spans.groupBy(DOC, HASH).agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    on = documents["doc_id"].cast("long").eqNullSafe(per_doc[DOC]) & (short == per_doc[HASH])
    joined = documents.join(per_doc, on, "left").select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, starts, stops in zip(*(c for c in batch.columns)):
                data, at, parts, n = (text.as_py() or "").encode(), 0, [], 0
                for a, b in zip(starts.as_py() or (), stops.as_py() or ()):
                    if data[b - length : b] == data[b - 1 : b] * length:  # the rest of a run repeats its first string
                        b = re.compile(re.escape(data[b - 1 : b]) + b"*", re.DOTALL).match(data, b).end()
                    if a > at or not n:
                        parts.append(data[at:a])
                        n += 1
                    at = max(at, b)
                kept = b"".join([*parts, data[at:]])
                out.append((doc.as_py(), len(data), len(data) - len(kept), n, kept))
            types = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
            yield pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in out], t) for i, (k, t) in enumerate(types.items())})

    joined = joined.withColumn("doc_id", F.col("doc_id").cast("long"))
    return joined.mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
