"""From raw documents to packed training sequences, one written table after another.

``run(spark, folder)`` applies the stages to the documents of a folder. Each stage takes all documents that
the stage before kept and, but for the last, returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import decontaminate, jobs, packing, quality, secrets, simhash
from cellcast.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, trained on the labelled ones, finds good."""
    labels = jobs.table(spark, sf_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = quality.fit_quality(docs.select("doc_id", "text"), labels)
    scored = docs.withColumn("_score", quality.quality_score(model, F.col("text")))
    return scored.where("_score >= 0.5").drop("_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that of the smallest id, or one without an id if none has any.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, width=4, radius=4, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = decontaminate.find_overlaps(docs, jobs.table(spark, sf_dir, "benchmark"))
    return found.where(~decontaminate.is_contaminated(F.col("overlap"))).drop("overlap")


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret by a mark; documents without one stay as they are."""
    found, spans = secrets.find_secrets(docs), F.col("secrets")
    text = secrets.redact(F.col("text"), spans)
    length = F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("text", text).withColumn("n_chars", length).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4,096 tokens."""
    return packing.pack_sequences(docs, jobs.sequence_tokenizer())


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scans", redacted_documents),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents; every stage is written and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
