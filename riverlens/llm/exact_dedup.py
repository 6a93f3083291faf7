"""Find documents with the same text, with frequent texts handled apart.

A Misra-Gries pass over the text digests (Spark's ``freqItems``) names every
text that may make up more than a given share of the rows. Their winners are
counted exactly, a table of bounded size, and broadcast, so the many copies of
a frequent text never meet in one task. All other digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlens.session import materialize


def exact_groups(documents: DataFrame, support: float = 0.001) -> DataFrame:
    """One row per document row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; a null text counts as empty. The row with the
    smallest ``doc_id`` of a group stays (a null id ranks last), and of
    repeated rows with that id exactly one. ``support`` is the share of rows
    from which a text may count as frequent; at most 1 / ``support`` texts do.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = materialize(  # row numbers must not change between the passes below
        documents.select("doc_id", F.sha2(text, 256).alias("text_sha256")).withColumn("row", F.monotonically_increasing_id())
    )
    frequent = rows.stat.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")

    def winners(part: DataFrame) -> DataFrame:
        return part.groupBy("text_sha256").agg(first, F.count("*").alias("group_size"))

    hot = rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
    rest = rows.join(F.broadcast(frequent), "text_sha256", "left_anti")
    judged = hot.join(F.broadcast(winners(hot)), "text_sha256").unionByName(rest.join(winners(rest), "text_sha256"))
    return judged.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )
