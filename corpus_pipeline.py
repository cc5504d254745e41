"""Raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept and returns the
documents that it keeps, with their columns unchanged; the last one returns the
training sequences. `run` writes every stage's result and reads it back, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powertrail.llm.decontaminate import decontaminated
from powertrail.llm.exact_duplicates import exact_duplicates
from powertrail.llm.language import UNDETERMINED, identified, learned
from powertrail.llm.near_duplicates import near_duplicates
from powertrail.llm.packing import packed_documents
from powertrail.llm.sizes import small_side
from powertrail.operators.staging import stable
from powertrail.session import checkpoint_dir


#: The least share of a text's words that its main language must have.
CLEAR_SHARE = 0.4

#: Holds a hash of the text while documents are matched with decisions on them.
_CONTENT = "_content"


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents with a clear main language, one with at least 40 % of the words.

    NULL, empty and letterless texts have none, nor have lists of words from
    many languages. While no document names its language, none can be learned,
    and every text with a letter stays.
    """
    languages = learned(docs.select("text", "lang"))
    # Other columns travel in a struct, as their names may be those that identification adds.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = identified(docs.select(others.alias("_row"), "text"), languages)
    rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < CLEAR_SHARE) if languages.names else ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.where(~rejected).select(*[F.col("text" if c == "text" else f"_row.`{c}`") for c in docs.columns])


def _without(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The documents that are not marked as another's duplicate.

    An id may stand for several texts, and rows may have none, so the decision
    on a text counts for that text under that id, or under no id, only.
    """
    dropped = small_side(decided.where("not kept").select(F.col("doc_id").alias("_id"), F.col("content").alias("_of")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col(_CONTENT) == F.col("_of"))
    return docs.withColumn(_CONTENT, F.xxhash64("text")).join(dropped, same, "left_anti").select(*_columns(docs))


def no_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those whose texts are equal but for white space; of repeated rows, one."""
    decided = exact_duplicates(docs)
    repeated = small_side(stable(decided.where("kept and group_size > 1").groupBy(F.col("doc_id").alias("_id"))
                                 .agg(F.count("*").alias("rows")).where("rows > 1").select("_id")))
    same = F.col("doc_id").eqNullSafe(F.col("_id"))
    left = _without(docs, decided)
    once = (left.join(repeated, same, "left_semi").select(*_columns(docs))
            .withColumn(_CONTENT, F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\x0c\r", ""))
            .dropDuplicates(["doc_id", _CONTENT]).drop(_CONTENT))
    return left.join(repeated, same, "left_anti").select(*_columns(docs)).union(once)


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the smallest doc_id, if any has one."""
    # Texts are told apart by their hash, as ids may be shared or missing.
    classes = near_duplicates(docs.select(F.xxhash64("text").alias("doc_id"), "text"))
    members = stable(docs.select("doc_id", F.xxhash64("text").alias("content")).distinct()
                     .join(stable(classes.where("class_size > 1").select("content", "class_id").distinct()), "content"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "content")
    best = stable(members.groupBy("class_id").agg(F.min(order).alias("best")))
    return _without(docs, members.join(best, "class_id").withColumn("kept", order == F.col("best")))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return decontaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packed_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", no_exact_copies),
    ("near deduplication", no_near_copies),
    ("benchmark decontamination", no_benchmark_text),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    shared = checkpoint_dir(spark)
    if not shared:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        shared = tempfile.mkdtemp(prefix="corpus-")
    folder = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
