"""Token counts through a cache of digests.

A count depends only on a text and a tokenizer, so it is stored under the digest of
both.  A run joins its texts' digests to the cache, encodes each missing text once
and appends the new counts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trigscope.llm.batches import clean_text, map_slices, read_documents, written
from trigscope.llm.sentencepiece_codec import load_model
from trigscope.session import new_output_dir

CACHE_SCHEMA = "digest string, n_tokens long"
CONTEXT_TOKENS = 4096

_processors: dict[bytes, SentencePieceProcessor] = {}


def processor_of(model: bytes) -> SentencePieceProcessor:
    """The library's processor for a model, built once in each Python process."""
    if model not in _processors:
        _processors[model] = SentencePieceProcessor(model_proto=model)
    return _processors[model]


def count_tokens(docs: DataFrame, cache_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs`` (doc_id, text, ...).

    ``cache_path`` names a Parquet table that lasts between runs; it is created when
    missing and only ever appended to.  Without it the run starts a fresh one in the
    session's shared storage.  Counts are without begin or end ids and over whole texts;
    null counts as the empty text.  Repeated rows give repeated results; other columns
    are ignored.
    """
    spark = docs.sparkSession
    model_bytes = load_model(model_path)
    model = spark.sparkContext.broadcast(model_bytes)
    version = hashlib.sha256(model_bytes).hexdigest()[:16]
    cache_path = cache_path or new_output_dir(spark, "token-counts")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    texts = docs.select("doc_id", clean_text().alias("text"))
    digest = F.concat(F.lit(version + "-"), F.sha2("text", 256))
    keys = written(texts.select("doc_id", digest.alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")
    # One row carries each missing text; copies stay behind as digests.
    missing = keys.join(read_cache(spark, cache_path), "digest", "left_anti").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    chosen = missing.select(F.col("doc_id").alias("carrier")).distinct()
    carriers = texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("carrier")), "left_semi")

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column("text").to_pylist()
        counts = [len(processor_of(model.value).encode(text)) for text in values]
        return pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    map_slices(carriers.select(digest.alias("digest"), "text"), encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return keys.join(read_cache(spark, cache_path), "digest").select("doc_id", "n_bytes", "n_tokens")


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, one row for each digest even if two runs added the same text."""
    return spark.read.schema(CACHE_SCHEMA).parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    counts = count_tokens(read_documents(spark, folder))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
