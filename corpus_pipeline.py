"""A training corpus from raw documents: five stages, each written as Parquet for the next.

Toxic documents go, one document of each near-duplicate group stays, byte strings that
an earlier document holds are cut out, documents with leaked benchmark items go, and the
rest is encoded for training.

Every stage keeps documents with null or empty texts (as toxic, repeated or leaked they can't count, but of several
only one stays as near copies) and documents without a doc_id, and returns an empty table for an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trigscope.llm.batches import read_documents, written
from trigscope.llm.decontamination import TILE_WORDS, leaked_items
from trigscope.llm.sentencepiece_codec import encode_and_decode
from trigscope.llm.simhash import MAX_BITS, SHINGLE_WORDS, similar_documents
from trigscope.llm.suffix_dedup import remove_repeated_bytes
from trigscope.llm.toxicity import drop_toxic, fit_toxicity, held_out
from trigscope.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the pattern grammar, fitted to the labels outside the held-out fifth, doesn't reject."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out())))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each SimHash group."""
    groups = similar_documents(docs, SHINGLE_WORDS, MAX_BITS)
    others = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def without_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the strings of 50 bytes or more that an earlier one holds.

    A character that lost some of its bytes goes whole, and so does a document of which
    nothing is left; one that was empty before stays.
    """
    cut = remove_repeated_bytes(docs).where((F.length("text") > 0) | (F.col("n_symbols") == 0))
    text = F.make_valid_utf8(F.col("text").cast("string"))
    kept = cut.withColumn("text", F.when(F.size("removed") > 0, F.replace(text, F.lit("\ufffd"), F.lit(""))).otherwise(text))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    A match shorter than ``TILE_WORDS`` words, as items like a single word give, is no reason to drop a document.
    """
    found = leaked_items(docs, read_table(spark, sf_dir, "benchmark")).where(F.col("longest") >= TILE_WORDS)
    leaks = written(found.select("doc_id").distinct(), "benchmark-leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    coded = encode_and_decode(docs)
    return coded.withColumn("n_tokens", F.size("ids")).withColumn("round_trip", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("repeated strings", without_repeated_strings),
    ("benchmark leaks", without_leaks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
