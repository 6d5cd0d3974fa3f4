"""Prepare a document corpus for training, stage by stage.

Documents without a recognised language and those that fail the quality rules go; of equal
and of nearly equal documents one stays; the rest is packed into training sequences. Each
stage reads what the one before it kept and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timefeat.llm.exact_dedup import drop_exact_duplicates
from timefeat.llm.language import UNDETERMINED, has_letter, predict, train
from timefeat.llm.packing import pack_documents
from timefeat.llm.quality import judge_quality
from timefeat.llm.simhash import near_duplicates
from timefeat.llm.text import ROW_KEY, stored, with_row_key, without_rejected
from timefeat.llm.tokens import read_tokenizer, tokenizer_path
from timefeat.sources import tables

MIN_LANGUAGE_SCORE = 0.5


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language a model of the labelled ones recognises.

    Without a model, because no labelled document has a letter, all documents with a letter stay.
    """
    model = train(docs)
    if model is None:
        return docs.filter(has_letter(F.col("text")))
    keyed = with_row_key(docs)
    found = predict(keyed, model, ROW_KEY)
    kept = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return without_rejected(keyed, stored(found.select("doc_id", kept.alias("kept")), "languages")).drop(ROW_KEY)


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the quality rules and come from an accepted source."""
    keyed = with_row_key(docs)
    return without_rejected(keyed, judge_quality(keyed, ROW_KEY)).drop(ROW_KEY)


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, one row for each group."""
    keyed = with_row_key(docs)
    kept = F.col("doc_id") == F.col("component_id")
    verdicts = stored(near_duplicates(keyed, ROW_KEY).select("doc_id", kept.alias("kept")), "near-duplicates")
    left = without_rejected(keyed, verdicts)
    if not verdicts.filter("kept").groupBy("doc_id").count().filter("count > 1").isEmpty():
        left = left.dropDuplicates([ROW_KEY])
    return left.drop(ROW_KEY)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return pack_documents(docs, read_tokenizer(tokenizer_path()))


STAGES = [
    ("language", language),
    ("quality", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents table and return what the last one gives."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
