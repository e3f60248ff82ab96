"""Corpus jobs: each reads the stored tables of a data folder and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import (decision_rules, exact_dedup, jaccard_join, packing, passage_quality, personal_data,
                          segment_sampling, sharding, simhash, suffix_dedup, vector_codes, window_dedup)
from footfall.llm.tables import documents, labels

MAX_TOKENS = 4096
ACCEPTED_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of whole texts, told apart from the copy that stays."""
    found = exact_dedup.exact_duplicates(documents(spark, data_dir))
    return found.withColumnRenamed("digest", "text_sha256")


def corpus_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Reproducible shuffle of all documents into shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents(spark, data_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                              F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    dealt = sharding.shuffled_shards(sized, ["doc_id", "text_crc32", "size"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned rules."""
    judged = decision_rules.judged_documents(documents(spark, data_dir), labels(spark, data_dir))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, data_dir)
    scored = passage_quality.quality_scores(docs, passage_quality.learn_quality(docs, labels(spark, data_dir)))
    return scored.select("doc_id", passage_quality.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents tokenized and packed into training sequences."""
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), MAX_TOKENS)
    return packing.packed_sequences(pieces, MAX_TOKENS)


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere."""
    return window_dedup.without_repeats(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles."""
    return jaccard_join.similar_documents(documents(spark, data_dir))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different segmentations of every document, for training that must not hang on one of them, and their texts."""
    model = tokenizer_file("piece_bpe_32k.model")
    return segment_sampling.decoded_texts(segment_sampling.sampled_segmentations(documents(spark, data_dir), model), model)


def without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes or more that occurred earlier."""
    return suffix_dedup.without_earlier_strings(documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    docs = documents(spark, data_dir)
    model = personal_data.learn_spans(personal_data.labelled_windows(docs))
    return personal_data.personal_data(docs, model)


def close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most three bits, over any number of steps."""
    return simhash.similar_fingerprints(documents(spark, data_dir))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of sixteen bytes, with what the codes lose, per row and per label."""
    coded, entries = vector_codes.vector_codes(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(entries)).alias("codebooks_sha256"))
