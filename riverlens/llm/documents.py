"""Helpers shared by the corpus operators: row keys, white space and digests.

A corpus is a DataFrame with ``doc_id`` (integer) and ``text``; other columns
pass through. Results that one step computes per document find their rows
again by ``doc_id`` and a hash of the text, compared null-safely, so null ids
and repeated rows neither get lost nor multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The ASCII white space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Internal column names, unlikely to clash with a caller's columns.
DOC, HASH = "__doc", "__text_hash"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def row_key() -> list[Column]:
    """Columns that identify a document row: its id and a hash of its text."""
    return [F.col("doc_id").cast("long").alias(DOC), F.xxhash64("text").alias(HASH)]


def attach(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join per-document results (with the ``row_key`` columns) to the document rows.

    ``results`` has one row per key, so no document row is lost or doubled.
    """
    left = documents.withColumns({"__left_doc": F.col("doc_id").cast("long"), "__left_hash": F.xxhash64("text")})
    on = left["__left_doc"].eqNullSafe(results[DOC]) & (left["__left_hash"] == results[HASH])
    return left.join(results, on, "left").drop("__left_doc", "__left_hash", DOC, HASH)


def replace_text(documents: DataFrame, text: Column, schema: StructType) -> DataFrame:
    """The rows with a new text, and with ``n_chars`` brought up to date where the table has it."""
    out = documents.withColumn("text", text)
    if "n_chars" in schema.fieldNames():
        out = out.withColumn("n_chars", F.char_length("text").cast(schema["n_chars"].dataType))
    return out.select(*schema.fieldNames())


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id is in fold -1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))
