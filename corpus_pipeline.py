"""Clean a document table and pack it into training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. ``folder``
holds the tables that stages learn from or check against.

Every stage but the last returns the columns it was given, whatever their names.
Rows with a null id or text are treated like others. Of near-duplicates, which
repeated rows are and also texts without words, one row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverlens.llm import decontaminate, line_dedup, packing, simhash, toxicity
from riverlens.llm.documents import read_table
from riverlens.llm.queries import toxicity_model
from riverlens.llm.token_ids import default_tokenizer
from riverlens.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    return toxicity.score(docs, toxicity_model(spark, folder), "__toxicity").filter("__toxicity < 0.5").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that another document keeps for them."""
    return line_dedup.without_shared_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.without_items(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces that fill sequences of 2,048, with their ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents``, each result written to the shared folder, and return the last."""
    docs, out = read_table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
