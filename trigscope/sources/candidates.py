"""Saved electron-muon candidates: per-trigger parallel arrays to one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

CHUNKS = "candidate_chunks"
MASS_PREFIX = "e_mu_mass_"


def candidate_triggers(chunks: DataFrame) -> list[str]:
    """Triggers with saved candidates, read from the ``e_mu_mass_{trigger}`` column names."""
    return [c[len(MASS_PREFIX):] for c in chunks.columns if c.startswith(MASS_PREFIX)]


def flatten_candidates(chunks: DataFrame) -> DataFrame:
    """One row per candidate: element i of ``e_mu_mass_T``, ``e_pt_T`` and ``mu_pt_T`` is candidate i of T.

    Copies of a chunk (equal ``chunk_id``) count once.  All triggers come out of
    one scan: each chunk row becomes an array of (trigger, zipped lists) and is
    exploded, so no union of per-trigger scans is needed.  NaN values are kept.
    """
    triggers = candidate_triggers(chunks)
    keep = ["chunk_id", "dataset"] + [f"{p}{t}" for t in triggers for p in (MASS_PREFIX, "e_pt_", "mu_pt_")]
    # Copies of a chunk are whole-row equal: a hash distinct collapses them map-side first.
    unique = chunks.select(*keep).distinct()
    per_trigger = F.array(*[
        F.struct(F.lit(t).alias("trigger"),
                 F.arrays_zip(F.col(f"{MASS_PREFIX}{t}").alias("e_mu_mass"), F.col(f"e_pt_{t}").alias("e_pt"),
                              F.col(f"mu_pt_{t}").alias("mu_pt")).alias("c"))
        for t in triggers])
    by_trigger = unique.select("chunk_id", "dataset", F.explode(per_trigger).alias("g"))
    flat = by_trigger.select("chunk_id", "dataset", F.col("g.trigger").alias("trigger"),
                             F.posexplode(F.coalesce(F.col("g.c"), F.array().cast(by_trigger.schema["g"].dataType["c"].dataType))))
    return flat.select("chunk_id", "dataset", "trigger", F.col("pos").cast("int").alias("pos"),
                       F.col("col.e_mu_mass").cast("double").alias("e_mu_mass"),
                       F.col("col.e_pt").cast("double").alias("e_pt"),
                       F.col("col.mu_pt").cast("double").alias("mu_pt"))


def candidates(spark: SparkSession, root: str) -> DataFrame:
    return flatten_candidates(read_table(spark, root, CHUNKS))


def dataset_triggers(spark: SparkSession, root: str) -> DataFrame:
    """Every (dataset, trigger) the chunks hold, whether or not it has candidates."""
    chunks = read_table(spark, root, CHUNKS)
    triggers = candidate_triggers(chunks)
    return (chunks.select("dataset").distinct()
            .select("dataset", F.explode(F.array(*[F.lit(t) for t in triggers])).alias("trigger")))
