"""From raw documents to training ids: keep good ones, drop copies, mix sources, encode.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables)``, where
``tables`` is the folder of the Parquet tables, and all but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm import mixing, pieces, quality, repeats, similar
from gridmart.session import new_work_dir

COPY_WORDS = 5
COPY_PERCENT = 80
MODEL_FILE = "piece_bpe_32k.model"


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = quality.train_quality(docs, labels, F.lit(True))
    scored = quality.score_quality(docs, model, score="_score")
    return scored.where(F.col("_score") >= quality.THRESHOLD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = similar.link_documents(docs, percent=COPY_PERCENT, shingle_words=COPY_WORDS)
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs).where("kept IS NOT NULL").select("doc_id", "sha256", "kept").distinct()
    joined = docs.withColumn("sha256", F.sha2("text", 256)).join(cut, ["doc_id", "sha256"], "left")
    text = F.coalesce("kept", "text")
    rest = joined.withColumn("text", text).where("kept IS NULL OR trim(kept) <> ''")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Piece ids of every document, with the vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return pieces.encode_texts(docs.select("doc_id", "source", "text"), vocabulary).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; each result is written and read again."""
    folder = new_work_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
