"""Runnable corpus jobs: each applies one operator to a table of a folder, mostly ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm import (alignment, byte_bpe, class_model, exact_dedup, hard_negatives, licenses, minhash, mixing, passages,
                          quality, secret_scan, simhash, token_files)
from lendwise.session import run_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measurements and the keep-or-drop verdict of every document."""
    return quality.apply_quality_rules(_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the known formats, and all spans as text."""
    spans = secret_scan.scan_secrets(_documents(spark, data_dir))
    known = F.filter("spans", lambda x: x["kind"] < len(secret_scan.PATTERNS))
    kinds = F.transform("spans", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.PATTERNS)]
    return spans.select("doc_id", *counts, F.sha2(secret_scan.spans_text(known), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    return mixing.words_taken(mixing.mix_sources(_documents(spark, data_dir)))


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases of every document, and the labels of all notices found in it."""
    found = licenses.find_licenses(_documents(spark, data_dir))
    phrases = F.filter("spans", lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["start"])
    cover = F.transform("spans", lambda x: x["cover"])
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        licenses.labels(phrases).alias("base_labels"), licenses.labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(cover), F.lit(0.0)).alias("score"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded as token ids and decoded again, as digests."""
    ranks = byte_bpe.read_ranks()
    decoded = byte_bpe.decode(byte_bpe.encode(_documents(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    kept = passages.remove_repeated_passages(_documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files, and lists what a reader finds in them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = token_files.tokenize(_documents(spark, data_dir), file.read())
    folder = run_folder(spark, "tokens")
    # Half of the bytes of plain ids are zero, which this compression removes best.
    tokens.write.option("compression", "zstd").parquet(f"{folder}/staged")
    token_files.write_tokens(spark.read.parquet(f"{folder}/staged"), f"{folder}/corpus")
    return token_files.read_tokens(spark, f"{folder}/corpus").select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them, chosen by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return class_model.score_documents(_documents(spark, data_dir), held_out)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with the groups as a digest."""
    found = alignment.align_tokens(_documents(spark, data_dir), *alignment.read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id among those that share most of its word pairs, directly or by others."""
    return minhash.near_duplicates(_documents(spark, data_dir))


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for a hundredth of all vectors; a seventh of the labels is moved on by one, as if mislabelled."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
