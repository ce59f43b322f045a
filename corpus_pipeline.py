"""Clean a document corpus for language-model training, stage by stage.

Each stage is written as Parquet before the next one reads it, and a run that
failed can go on from there.  Null and empty texts pass every stage; rows with a null
id have no say about others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.jaccard import near_duplicates
from riskflow.llm.leaks import find_leaks
from riskflow.llm.pieces import encode_pieces
from riskflow.llm.queries import document_toxicity_model, piece_model
from riskflow.llm.repeats import remove_repeats
from riskflow.llm.toxicity import score_toxicity
from riskflow.session import run_folder
from riskflow.sources.tables import path_exists

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the toxicity grammar does not reject."""
    scored = score_toxicity(docs, document_toxicity_model(spark, tables_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each class of near-duplicates."""
    others = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 or more words that also start earlier; drop documents left without words."""
    rest = remove_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", n_chars).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    leaks = find_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the bytes of its text that each piece covers."""
    encoded = encode_pieces(docs.select("doc_id", "lang", "source", "text"), piece_model())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", "piece_start", "piece_end")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents table.

    ``folder`` keeps each stage's result.  Called again with it after a failure, the
    run goes on behind the last stage that was complete.
    """
    folder = folder or run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        result = f"{folder}/{number}-{name}"
        if not path_exists(spark, f"{result}/_SUCCESS"):
            stage(spark, docs, tables_dir).write.mode("overwrite").parquet(result)
        docs = spark.read.parquet(result)
    return docs
