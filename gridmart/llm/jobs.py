"""Jobs over a folder of Parquet tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridmart.llm import (
    centroids,
    extraction,
    language,
    mixing,
    neighbours,
    pieces,
    quality,
    repeats,
    similar,
    url_filter,
    warc,
)
from gridmart.session import new_work_dir, stored

# Rules of the URL filter: the longest that fits decides.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold for held-out tests: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(-1))


def detected_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the two folds that are not held out."""
    documents = read(spark, tables, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.train_language(documents, ~held_out)
    return language.detect_language(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def filtered_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the URL of every page under ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.filter_urls(read(spark, tables, "pages").select("page_id", "url"), rules).drop("url")


def extracted_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_text(read(spark, tables, "pages").select("page_id", "url", "html")).drop("html")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(read(spark, tables, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the four folds that are not held out."""
    documents = read(spark, tables, "documents")
    held_out = fold("doc_id", 5) == 0
    model = quality.train_quality(documents, read(spark, tables, "labels"), ~held_out)
    scored = quality.score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = read(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text.

    ``model`` is a SentencePiece file that the driver can read; by default the one
    in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = pieces.load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read(spark, tables, "documents").select("doc_id", "text")
    return pieces.check_encoding(documents, vocabulary).select(
        "doc_id",
        F.coalesce(F.size("encoded.ids"), F.lit(0)).alias("n_ids"),
        "encoded.ids",
        "encoded.decoded_sha256",
        "encoded.exact",
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Component of every document under links of at least 90 % similarity on runs of three words."""
    return similar.link_documents(read(spark, tables, "documents"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses when strings of 100 bytes that occur earlier are removed."""
    return repeats.remove_repeats(read(spark, tables, "documents")).drop("kept", "sha256")


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every vector with 64 components, with the inertia and digest of its centroid."""
    assigned, found = centroids.cluster_vectors(read(spark, tables, "embeddings"))
    assigned = stored(assigned, "clusters")
    # One row for each centroid.
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    summary = inertia.join(found.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it comes back from the WARC archives that it was written to."""
    folder = new_work_dir(spark, "archives")
    warc.write_archives(read(spark, tables, "pages"), folder)
    records = warc.read_archives(spark, folder, payloads=False).where("problem is null")
    return records.select(
        F.expr("try_cast(regexp_extract(record_id, '-?[0-9]+', 0) as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '-?[0-9]+', 0) as long)").alias("refers_to"),
    )
