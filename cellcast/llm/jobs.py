"""One function per corpus query: reads its tables from a folder and returns the whole result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm import decontaminate, language, licences, neighbours, packing, quality, secrets, simhash, toxicity, warc, wrappers
from cellcast.session import state_path


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def sequence_tokenizer() -> str:
    """The word-level vocabulary that training sequences are made with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is benchmark text, which items occur in it, and whether that taints it."""
    found = decontaminate.find_overlaps(
        table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark")
    )
    overlap = F.col("overlap")
    return found.select(
        "doc_id",
        overlap["n_words"].alias("n_words"),
        decontaminate.hit_words(overlap).alias("n_hit"),
        F.size(overlap["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(overlap["items"], ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(overlap).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    return packing.pack_sequences(table(spark, sf_dir, "documents"), sequence_tokenizer())


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in each document: counts by form, a digest of the known forms, and all spans."""
    found = secrets.find_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    known = F.filter(spans, lambda s: s["kind"] != secrets.KINDS.index("guess"))
    return found.select(
        "doc_id",
        *(secrets.count_kind(spans, k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(secrets.written_spans(known), 256).alias("base_sha256"),
        secrets.written_spans(spans).alias("spans"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as it reads back from the WARC archives written here: size, digest, kind of record."""
    files = warc.write_archives(table(spark, sf_dir, "pages"), state_path(spark, "warc", uuid.uuid4().hex))
    return warc.read_archives(files).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = neighbours.usable_vectors(table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    index = neighbours.build_index(vectors, k=6)
    return neighbours.search_index(index, vectors.where("vec_id % 50 = 0"), k=5)


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def known_labels(spark: SparkSession, sf_dir: str, name: str, parts: int, held_out: int) -> DataFrame:
    """(doc_id, label) of the labelled documents outside the held-out fold."""
    labels = table(spark, sf_dir, "labels").where(fold(parts) != held_out)
    return labels.select("doc_id", F.col(name).cast("int").alias("label")).where("label is not null")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learned without the fold that is held out for measuring it."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(documents, known_labels(spark, sf_dir, "quality", 3, 1))
    scored = documents.select("doc_id", (fold(3) == 1).alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned without the fold that is held out for measuring it."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents.where(fold(4) != 2), known_labels(spark, sf_dir, "toxic", 4, 2))
    scored = documents.select("doc_id", (fold(4) == 2).alias("held_out"), toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned without the fold that is held out for measuring it."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(documents.where(fold(4) != 2))
    found = F.col("found")
    scored = documents.select("doc_id", (fold(4) == 2).alias("held_out"), language.predict_language(model, F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", found["lang"].alias("lang_pred"), found["score"].alias("score"), found["certain"].alias("certain"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = wrappers.main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that are a known licence, and the licence notices among the lines of all documents."""
    return licences.find_licences(table(spark, sf_dir, "documents"), licences.known_licences(spark))
