"""The corpus jobs: each reads its table in ``folder`` and returns one row per document, page or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlens.llm import exact_dedup as exact
from riverlens.llm import line_dedup as lines
from riverlens.llm import embedding_dedup, language, packing, passage_dedup, records, simhash, toxicity, url_trust
from riverlens.llm.documents import DOC, fold, read_table
from riverlens.llm.token_ids import default_tokenizer
from riverlens.session import fresh_dir

#: Verdicts for addresses: host and subdomains, then the start of the path.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that at least three documents share stay only in the one with the largest id."""
    rows = lines.line_dedup(read_table(spark, folder, "documents"), min_chars=20, min_docs=3)
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of documents with equal text and the row of each that stays."""
    return exact.exact_groups(read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Training sequences of 2,048 tokens: where each piece of each document lies."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_records(spark: SparkSession, folder: str, out: str | None = None, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as binary token records below ``out`` and return what the files hold."""
    out = out or fresh_dir(spark, "token_records")
    records.write_records(read_table(spark, folder, "documents"), out, tokenizer or default_tokenizer())
    index = spark.read.parquet(f"{out}/index")
    rows = records.read_records(spark, out).select("shard", "offset", "doc_id", F.crc32("ids").alias("ids_crc32"))
    return rows.join(index, ["shard", "offset"]).select("doc_id", "start", "n_tokens", "ids_crc32")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and the near-duplicate group of each."""
    groups = simhash.near_groups(read_table(spark, folder, "documents"), words=3, max_bits=3, seed=42)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the address rules, and by link trust of its host elsewhere."""
    rows = url_trust.judge_pages(read_table(spark, folder, "pages"), URL_RULES)
    return rows.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language.train(documents.filter(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    rows = toxicity.score(documents, toxicity_model(spark, folder)).select("doc_id", F.col("toxicity").alias("score"))
    return rows.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The model that the labels outside the held-out fifth teach."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    taught = labels.filter(fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
    return toxicity.train(documents.select("doc_id", "text").join(F.broadcast(toxicity.draw_labels(taught)), "doc_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    rows = passage_dedup.passage_dedup(read_table(spark, folder, "documents"), length=50)
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of nearly the same direction under one label, and the one of each group that stays."""
    return embedding_dedup.near_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)
