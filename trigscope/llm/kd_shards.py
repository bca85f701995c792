"""Shards of equal size from a k-d tree over document metadata.

Documents are points in the space of their metadata (language, source, length).  The
tree splits every node at the median of its bytes along the dimension in which it is
widest, until the leaves reach the target size; neighbours in metadata so share a shard.
Medians are found by distributed histograms that narrow down on a 63-bit coordinate.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trigscope.llm.batches import clean_text, read_documents, written

SHARDS = 8
DIMENSIONS = ("lang", "source", "length")
STEP = 13  # bits of the coordinate settled by one histogram
BLOCK_ROWS = 200_000


def dimensions() -> list[F.Column]:
    """Each dimension as a 20-bit number; the categories of a text column get fixed places."""
    category = lambda name: F.shiftright(F.crc32(F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")), 12).alias(name)
    return [category("lang"), category("source"), F.least(F.lit((1 << 20) - 1), F.floor(F.log2("size") * 32768)).cast("long").alias("length")]


def kd_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row; ``shards`` is a power of two.

    ``size`` is the text's UTF-8 bytes plus 1 (null: 1).  Shards have nearly equal sizes.  Equal
    texts share a shard unless they make up over a fortieth of one; such a group
    is dealt by doc_id, so that even a third of all rows can't unbalance the shards.  ``slot``
    numbers the rows of a shard from 0 without gaps.
    """
    levels = int(math.log2(shards))
    if 1 << levels != shards:
        raise ValueError("shards must be a power of two")
    text = clean_text()
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("digest"),
            "lang",
            "source",
        ),
        "document-sizes",
    )
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    heavy = rows.groupBy("digest").agg(F.sum("size").alias("weight")).where(F.col("weight") > total / shards / 40).select("digest", F.lit(1).alias("heavy"))
    # At most forty texts for each shard can be that heavy, which bounds the broadcast.
    sliced = rows.join(F.broadcast(heavy), "digest", "left").withColumn("slice", F.when(F.col("heavy") == 1, F.pmod(F.xxhash64("doc_id"), F.lit(1024))).otherwise(0))
    points = sliced.groupBy("digest", "slice").agg(F.sum("size").alias("weight"), F.min("lang").alias("lang"), F.min("source").alias("source"), F.min("size").alias("size"))
    points = written(points.select("digest", "slice", "weight", *dimensions()), "shard-points")

    node = F.lit(0)
    for _ in range(levels):
        node = split(points.withColumn("node", node), node)
    placed = points.select("digest", "slice", node.cast("int").alias("shard"))
    located = written(sliced.join(placed, ["digest", "slice"]).select("doc_id", "size", "text_crc32", "shard"), "sharded-documents")

    # Slots are numbered inside blocks of bounded size and moved by the sizes of the blocks before.
    block = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 + count // BLOCK_ROWS)).alias("block")
    located = located.select("*", block)
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    moved = located.groupBy("shard", "block").count().select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return located.withColumn("inside", inside).join(moved, ["shard", "block"]).select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("inside")).alias("slot"))


def split(points: DataFrame, node: F.Column) -> F.Column:
    """Number of each point's half after every node was cut at its weighted median."""
    widths = points.groupBy("node").agg(*((F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS), F.sum("weight").alias("weight")).collect()
    widest = {r["node"]: max(DIMENSIONS, key=lambda d: r[d]) for r in widths}
    # The dimension's 20 bits, then 43 bits of the digest, which spread its ties.
    along = lambda name: F.shiftleft(F.col(name), 43) + F.shiftrightunsigned("digest", 21)
    place = choose(node, {n: along(d) for n, d in widest.items()})
    half = {r["node"]: r["weight"] / 2 for r in widths}
    low = {n: 0 for n in half}
    located = points.select("node", "weight", place.alias("place"))
    for shift in range(63 - STEP, -1, -STEP):
        width = 1 << (shift + STEP)
        start = choose(F.col("node"), {n: F.lit(v) for n, v in low.items()})
        bins = located.where((F.col("place") >= start) & (F.col("place") - start < width) if shift + STEP < 63 else F.lit(True))
        bins = bins.groupBy("node", F.shiftright(F.col("place") - start, shift).alias("bin")).agg(F.sum("weight").alias("weight")).orderBy("node", "bin").collect()
        settled = set()
        for row in bins:  # at most 2^13 bins for each node
            n = row["node"]
            if n in settled:
                continue
            if row["weight"] > half[n]:
                low[n] += row["bin"] << shift
                settled.add(n)
            else:
                half[n] -= row["weight"]
        # Where rounding leaves no bin, the cut stays at the start of the range.
    return node * 2 + (place >= choose(node, {n: F.lit(v) for n, v in low.items()})).cast("int")


def choose(node: F.Column, values: dict[int, F.Column]) -> F.Column:
    out = F.lit(0).cast("long")
    for number, value in values.items():
        out = F.when(node == number, value).otherwise(out)
    return out


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return kd_shards(read_documents(spark, folder)).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
