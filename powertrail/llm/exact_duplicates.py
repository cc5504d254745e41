"""Exact duplicates found by progressive refinement.

Texts are grouped by length, then by a hash of their beginning, and only those
that still share a group are hashed as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.sizes import small_side
from powertrail.operators.staging import stable

PREFIX_CHARS = 64


def _bare(text: str) -> Column:
    """The text without ASCII white space."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), " \t\n\x0b\x0c\r", "")


def exact_duplicates(docs: DataFrame, all_digests: bool = False) -> DataFrame:
    """Group the documents (doc_id, text) whose texts are equal but for white space.

    NULL counts as empty; white space is the space and the characters 9 to 13.
    Of a group, the row with the longest original text stays, then the one with
    the smallest doc_id (NULL first). Returns one row per row: `doc_id`,
    `content` (xxhash64 of the original text), `keep_id` (the doc_id that
    stays), `group_size` in rows, `kept`, and `text_sha256` of the text without
    white space, which is NULL where an earlier step already told the text
    apart, unless `all_digests`. Rows that repeat under the doc_id that stays
    are all marked as kept.
    """
    # When every text is hashed anyway, the hash is all that needs to travel.
    content = F.sha2("_bare", 256) if all_digests else F.col("text")
    measured = docs.select("doc_id", "text", _bare("text").alias("_bare")).select(
        "doc_id", F.xxhash64("text").alias("content"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"), content.alias("whole"),
        F.octet_length("_bare").alias("size"), F.xxhash64(F.substring("_bare", 1, PREFIX_CHARS)).alias("start"))
    keys = stable(measured.groupBy("size", "start").agg(F.count("*").alias("n")))
    same_size = keys.groupBy("size").agg(F.sum("n").alias("rows")).where("rows > 1").select("size")
    same_start = keys.join(same_size, "size", "left_semi").where("n > 1").select("size", "start", F.lit(True).alias("open"))

    digest = F.col("whole") if all_digests else F.when(F.col("open"), F.sha2(_bare("whole"), 256))
    rows = stable(measured.join(small_side(same_start), ["size", "start"], "left").select(
        "doc_id", "content", "n_chars", F.coalesce("open", F.lit(False)).alias("open"), digest.alias("text_sha256")))
    # Stored first: an aggregate in the join's own stage would keep a very large group in one task.
    groups = stable(rows.where("open").groupBy("text_sha256")
                    .agg(F.min(F.struct(-F.col("n_chars"), "doc_id")).alias("best"), F.count("*").alias("group_size"))
                    .where("group_size > 1").select("text_sha256", F.struct("best.doc_id").alias("keep"), "group_size"))
    return (rows.where("open").join(groups, "text_sha256", "left").unionByName(rows.where("not open"), allowMissingColumns=True)
            .select("doc_id", "content", F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal document that stays for it."""
    found = exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), all_digests=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
