"""Corpus queries: each applies one operator to a whole table.

Every function takes the session and the folder of Parquet tables.  Texts
themselves stay in the operators' results; the queries return digests of them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.hidden_markov import score_texts
from riskflow.llm.jaccard import near_duplicates
from riskflow.llm.languages import fit_languages, identify_languages
from riskflow.llm.leaks import find_leaks
from riskflow.llm.neighbours import nearest_neighbours
from riskflow.llm.pieces import decode_pieces, encode_pieces
from riskflow.llm.ranking import rank_documents
from riskflow.llm.repeats import remove_repeats
from riskflow.llm.simhash import simhash_components
from riskflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from riskflow.llm.warc import read_archives, write_archives


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of SentencePiece ids of each document, digests of the ids and of
    the text decoded from them, and how many source bytes the pieces cover."""
    model = piece_model()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, model).select("doc_id", "ids", F.element_at("piece_end", -1).alias("covered_bytes"))
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "covered_bytes",
    )


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words before and removed, and a digest of what is left, for each document
    after cutting every passage of 20 or more words that also starts earlier."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC files and list the records read back from them."""
    folder, manifest = write_archives(_table(spark, tables_dir, "pages"))
    return read_archives(folder, manifest, payloads=False).drop("payload", "url")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document under a hidden Markov model and under
    unigram counts, both learnt from six sevenths of the documents."""
    held_out = _fold(7) == 2
    docs = _table(spark, tables_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the item and its share."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The grammar learnt from the labelled documents outside the held-out fifth."""
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    return fit_toxicity(_table(spark, tables_dir, "documents"), labels)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and how many of its clauses are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", (_fold(5) == 0).alias("held_out"), "text")
    return score_toxicity(docs, document_toxicity_model(spark, tables_dir)).drop("text")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-duplicates and number of links of each document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def link_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of near-duplicates it belongs to."""
    return simhash_components(_table(spark, tables_dir, "documents"))


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
