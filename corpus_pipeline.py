"""Prepares a document table for training, stage by stage.

Every stage takes the documents that the stage before kept, as a stored
table, and decides on its own input.  All but the last return the columns of
``documents``; the last returns the packed sequences.  Null texts count as
empty, and an empty table passes through every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import exact_dedup, jaccard_join, packing, passage_quality, personal_data
from footfall.llm.jobs import ACCEPTED_SCORE, MAX_TOKENS, tokenizer_file
from footfall.llm.tables import broadcast_checked, documents, labels, stored


def _one_of_each(docs: DataFrame, judge: Callable[..., DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps.

    Rows are told apart by a number of their own, so that repeated rows, rows
    that share an id and rows without one are judged like all others.
    """
    row = "row_number"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    judged = judge(numbered, id_col=row)
    dropped = stored(judged.where("NOT kept").select(F.col("doc_id").alias(row)), "dropped-documents")
    return numbered.join(broadcast_checked(dropped, 8), row, "left_anti").select(docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the passage-attention classifier rejects."""
    model = passage_quality.learn_quality(docs, labels(spark, sf_dir))
    return passage_quality.accepted(docs, model, ACCEPTED_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _one_of_each(docs, exact_dedup.exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a shingle similarity of 0.8 or more."""
    return _one_of_each(docs, jaccard_join.similar_documents)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    model = personal_data.learn_spans(personal_data.labelled_windows(docs))
    masked = personal_data.masked_documents(docs, model)
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast(kind), "n_chars")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), MAX_TOKENS)
    return packing.packed_sequences(pieces, MAX_TOKENS)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
