"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A shard is a sequence of frames in ascending ``doc_id`` order:

    length    8 bytes, of the record
    checksum  4 bytes, masked CRC-32 of the length
    record    a flag byte, the doc_id (8 bytes), then the token ids
    checksum  4 bytes, masked CRC-32 of the record
    newline   1 byte

All numbers are little-endian. Flag 1: the record has a doc_id; flag 2: ids
take four bytes, else two. Checksums are masked by a rotation and an added
constant, so that a checksum over data that holds checksums stays meaningful.
Shards are written by Spark's text sink, whose line end is the frame's last
byte, so they can lie on any file system that Spark writes to.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverlens.llm.token_ids import word_encoder

MASK_DELTA = 0xA282EAD8
HEAD, TAIL = 12, 5
HAS_ID, WIDE = 1, 2


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    wide = bool(len(ids)) and int(ids.max()) > 0xFFFF
    record = struct.pack("<Bq", (doc_id is not None) * HAS_ID + wide * WIDE, doc_id or 0) + ids.astype("<u4" if wide else "<u2").tobytes()
    length = struct.pack("<Q", len(record))
    return b"".join((length, struct.pack("<I", masked_crc(length)), record, struct.pack("<I", masked_crc(record)), b"\n"))


def unframe(data: memoryview, at: int) -> tuple[int | None, np.ndarray, int]:
    """The doc_id and ids of the record at an offset, and the offset of the next one; checksums are verified."""
    length, check = struct.unpack_from("<QI", data, at)
    record = data[at + HEAD : at + HEAD + length]
    if check != masked_crc(data[at : at + 8]) or struct.unpack_from("<I", data, at + HEAD + length)[0] != masked_crc(record):
        raise ValueError(f"damaged record at offset {at}")
    flags, doc_id = struct.unpack_from("<Bq", record)
    ids = np.frombuffer(record[9:], "<u4" if flags & WIDE else "<u2").astype("<u4")
    return doc_id if flags & HAS_ID else None, ids, at + HEAD + length + TAIL


def framer(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                docs, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                ids = (np.append(np.frombuffer(x, "<u4"), np.uint32(end_id)) for x in encoder.encode(texts))
                # Without the newline, which the text sink adds.
                yield pa.RecordBatch.from_pydict({"frame": pa.array([frame(d, x)[:-1] for d, x in zip(docs, ids)], pa.binary())})

    return run


def _shards(spark: SparkSession, path: str) -> DataFrame:
    """The data files of a record folder: shard number and content."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/data")
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("int").alias("shard"), "content")


def write_records(documents: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write each document's ids and ``end_id`` to ``path``/data, and the index to ``path``/index.

    Documents are in ascending ``doc_id`` order across shards, null ids first;
    rows that share an id follow each other. A null text has ``end_id`` alone.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = f.read()
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    frames = rows.mapInArrow(framer(content, end_id), "frame binary").select(F.col("frame").cast("string"))
    frames.write.option("lineSep", "\n").text(f"{path}/data")
    write_index(documents.sparkSession, path)


def write_index(spark: SparkSession, path: str) -> None:
    """Index every record by shard and offset, with the number of ids that all earlier records hold."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                view, at, before, rows = memoryview(data.as_buffer()), 0, 0, []
                while at < len(view):
                    (length,) = struct.unpack_from("<Q", view, at)
                    n = (length - 9) // (4 if view[at + HEAD] & WIDE else 2)
                    rows.append((shard, at, n, before))
                    at, before = at + HEAD + length + TAIL, before + n
                names = ("shard", "offset", "n_tokens", "before")
                yield pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in rows], pa.int32() if not i else pa.int64()) for i, k in enumerate(names)})

    rows = _shards(spark, path).mapInArrow(entries, "shard int, offset long, n_tokens long, before long")
    rows.write.parquet(f"{path}/parts")
    rows = spark.read.parquet(f"{path}/parts")
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("total"))  # one row per file
    earlier = F.sum("total").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(earlier, F.lit(0)).alias("base"))
    index = rows.join(shards, "shard").select("shard", "offset", "n_tokens", (F.col("base") + F.col("before")).alias("start"))
    index.write.parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record in file order within its shard: shard, offset, doc_id, ids (little-endian 32-bit). Damaged records raise an error."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                view, at = memoryview(data.as_buffer()), 0
                while at < len(view):
                    rows = []
                    while at < len(view) and len(rows) < 1024:
                        doc_id, ids, after = unframe(view, at)
                        rows.append((shard, at, doc_id, ids.tobytes()))
                        at = after
                    yield _batch(rows)

    return _shards(spark, path).mapInArrow(records, "shard int, offset long, doc_id long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"shard": pa.int32(), "offset": pa.int64(), "doc_id": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_pydict({k: pa.array([r[i] for r in rows], t) for i, (k, t) in enumerate(types.items())})


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Every record, shards and the records of each in an order drawn from ``seed``, found by the offset index."""
    draw = F.xxhash64(F.lit(seed), "shard", "offset")
    offsets = spark.read.parquet(f"{path}/index").groupBy("shard").agg(F.array_sort(F.collect_list(F.struct(draw.alias("draw"), "offset"))).alias("order"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data, offsets in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                view = memoryview(data.as_buffer())
                for i in range(0, len(offsets), 1024):
                    yield _batch([(shard, at, *((d, x.tobytes()) for d, x, _ in [unframe(view, at)]).__next__()) for at in offsets[i : i + 1024]])

    files = _shards(spark, path).join(offsets, "shard").select("shard", "content", F.col("order.offset").alias("offsets"))
    return files.orderBy(F.xxhash64(F.lit(seed), "shard")).mapInArrow(records, "shard int, offset long, doc_id long, ids binary")
