"""File-catalogue jobs: manifests, the listing-based builder, the census, tolerant scans and file limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir
from ..sources import manifests as M
from ..sources.tables import EVENT_KEY, L1NANO, SCOUTING, read_back, read_damaged, read_table, table_parts
from .common import l1nano, scouting


def manifest_load(spark: SparkSession, root: str) -> DataFrame:
    """File list of each dataset from the JSON manifests, numbered by first appearance."""
    return M.manifest_files(read_table(spark, root, "manifests"))


def manifest_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the file list from the storage listing and write it as a manifest table."""
    files = M.manifest_from_listing(read_table(spark, root, "file_listing"))
    out = new_output_dir(spark, "manifest")
    files.write.partitionBy("dataset").parquet(out)
    return read_back(spark, out).select("dataset", "file_pos", "path", "object_path")


def _census(spark: SparkSession, root: str, file_events: DataFrame | None = None) -> DataFrame:
    """Every listed file with its events and status; ``file_events`` takes the place of reading the event tables."""
    if file_events is None:
        file_events = M.file_events([scouting(spark, root), l1nano(spark, root)], EVENT_KEY)
    files = M.manifest_files(read_table(spark, root, "manifests")).select("dataset", "path").distinct()
    listing = read_table(spark, root, "file_listing").select("path", "size_bytes")
    counts = M.events_per_file(file_events)
    j = (files.join(listing.withColumn("_listed", F.lit(True)), "path", "left")
         .join(counts.withColumnRenamed("source_file", "path"), "path", "left"))
    n = F.coalesce("n_events", F.lit(0)).cast("bigint")
    status = F.when(F.col("_listed").isNull(), F.lit("missing")).when(n > 0, F.lit("ok")).otherwise(F.lit("bad"))
    return j.select("dataset", "path", n.alias("n_events"), status.alias("status"),
                    F.when(F.col("_listed").isNotNull(), F.col("size_bytes")).alias("size_bytes"))


def file_census(spark: SparkSession, root: str) -> DataFrame:
    """Events per listed file with status ok, bad (empty or unreadable) or missing; the ok list is saved."""
    return spark.read.parquet(save_census(spark, root) + "/census")


def save_census(spark: SparkSession, root: str, checks: DataFrame | None = None) -> str:
    """Write the census and the list of usable files, which later scans can take; returns their folder.

    With ``checks`` (check_id, path, checked_at, error) a file is usable only if its newest check, if it has
    any, found no error.
    """
    out = new_output_dir(spark, "census")
    _census(spark, root).write.parquet(out + "/census")
    ok = spark.read.parquet(out + "/census").filter(F.col("status") == "ok").select("dataset", "path")
    if checks is not None:
        newest = checks.groupBy(F.regexp_replace("path", r"^\s+|\s+$", "").alias("path")).agg(
            F.max(F.struct("checked_at", "check_id", "error")).alias("c"))
        ok = ok.join(newest.where("c.error is not null"), "path", "left_anti").select("dataset", "path")
    ok.write.parquet(out + "/ok_files")
    return out


def from_listed_files(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows whose ``source_file`` is in a saved file list; white space around paths doesn't matter."""
    names = listed.select(F.regexp_replace("path", r"^\s+|\s+$", "").alias("_path")).distinct()
    return rows.join(names, F.regexp_replace("source_file", r"^\s+|\s+$", "") == F.col("_path"), "left_semi")


def scan_tolerant(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: listed files, files read, files skipped and distinct events read; skips never fail.

    The summary is computed from the tables that :func:`save_tolerant_scan` writes.
    """
    out = save_tolerant_scan(spark, root)
    census = spark.read.parquet(out + "/files")
    report = census.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_listed"), F.count_if(F.col("status") == "ok").alias("n_read"))
    n_ev = spark.read.parquet(out + "/events").groupBy("dataset").agg(F.count(F.lit(1)).alias("n_events"))
    listed, read = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_listed", "n_read"))
    every = M.manifest_datasets(read_table(spark, root, "manifests"))
    return every.join(report, "dataset", "left").join(n_ev, "dataset", "left").select(
        "dataset", listed.alias("n_listed"), read.alias("n_read"),
        (listed - read).cast("bigint").alias("n_skipped"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


def save_tolerant_scan(spark: SparkSession, root: str) -> str:
    """Read what can be read of the event tables, each once, and write it to a fresh folder, which is returned.

    It holds ``files`` (the census), ``events`` (the distinct events of usable files), ``skipped`` (missing and
    unreadable listed files with their status) and ``damaged_parts`` (Parquet parts of the event tables that gave no
    row, with their size).  What a part gives before its damaged spot is kept.
    """
    out = new_output_dir(spark, "tolerant_scan")
    tables = [read_damaged(spark, root, name).select("source_file", *EVENT_KEY, "part") for name in (SCOUTING, L1NANO)]
    tables[0].unionByName(tables[1]).distinct().write.parquet(out + "/read")
    read = spark.read.parquet(out + "/read")
    parts = table_parts(spark, root, SCOUTING).unionByName(table_parts(spark, root, L1NANO))
    parts.join(read.select("part").distinct(), "part", "left_anti").select("path", "size_bytes").write.parquet(out + "/damaged_parts")
    _census(spark, root, M.file_events([read], EVENT_KEY)).write.parquet(out + "/files")
    census = spark.read.parquet(out + "/files")
    ok = census.filter(F.col("status") == "ok").select("dataset", F.col("path").alias("source_file"))
    read.join(ok, "source_file").select("dataset", *EVENT_KEY).distinct().write.parquet(out + "/events")
    census.filter(F.col("status") != "ok").select("dataset", "path", "status").write.parquet(out + "/skipped")
    return out


def scan_tolerant_report(spark: SparkSession, root: str) -> DataFrame:
    """The per-file skip report that accompanies :func:`scan_tolerant`."""
    return _census(spark, root).filter(F.col("status") != "ok").select("dataset", "path", "status")


def limit_files(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Per dataset: the first n manifest files (all if n is -1) and the distinct events they hold."""
    manifests = read_table(spark, root, "manifests")
    files = M.manifest_files(manifests)
    if n >= 0:
        files = files.filter(F.col("file_pos") < n)
    n_files = files.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_files"))
    ev = (scouting(spark, root).select("source_file", *EVENT_KEY)
          .unionByName(l1nano(spark, root).select("source_file", *EVENT_KEY)))
    chosen = files.select("dataset", F.col("path").alias("source_file"))
    n_ev = (ev.join(chosen, "source_file").select("dataset", *EVENT_KEY).distinct()
            .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_events")))
    return M.manifest_datasets(manifests).join(n_files, "dataset", "left").join(n_ev, "dataset", "left").select(
        "dataset", F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"), F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"))


# ---------------------------------------------------------------- DuckDB restatements

MANIFEST_BUILD_SQL = """
SELECT split_part(path, '/', -3) AS dataset,
       CAST(row_number() OVER (PARTITION BY split_part(path, '/', -3) ORDER BY path) - 1 AS INTEGER) AS file_pos,
       path, 'Events' AS object_path
FROM file_listing WHERE ends_with(path, '.root')
"""

# Every (manifest, dataset, entry) with its trimmed path and tree; ``entry`` orders entries within a manifest.
_ENTRIES_SQL = """
WITH m AS (SELECT manifest_name, CAST(body AS JSON) AS j FROM manifests),
d AS (SELECT manifest_name, j, unnest(json_keys(j)) AS dataset, unnest(range(len(json_keys(j)))) AS d_pos FROM m),
f AS (SELECT manifest_name, dataset, d_pos, json_extract(j, '$."' || dataset || '".files') AS files FROM d),
obj AS (SELECT manifest_name, dataset, d_pos, unnest(map_entries(CAST(files AS MAP(VARCHAR, VARCHAR)))) AS kv,
               unnest(range(len(json_keys(files)))) AS e_pos
        FROM f WHERE json_type(files) = 'OBJECT'),
arr AS (SELECT manifest_name, dataset, d_pos, unnest(CAST(files AS JSON[])) AS el,
               unnest(range(CAST(json_array_length(files) AS BIGINT))) AS e_pos
        FROM f WHERE json_type(files) = 'ARRAY'),
e AS (SELECT manifest_name, dataset, d_pos, e_pos, kv.key AS path, kv.value AS object_path FROM obj
      UNION ALL
      SELECT manifest_name, dataset, d_pos, e_pos,
             CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.file') ELSE json_extract_string(el, '$') END,
             CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.object_path') ELSE 'Events' END
      FROM arr)
SELECT manifest_name, dataset, d_pos, e_pos, regexp_replace(path, '^\\s+|\\s+$', '', 'g') AS path, coalesce(object_path, 'Events') AS object_path
FROM e WHERE path IS NOT NULL AND trim(path) != ''
"""

MANIFEST_LOAD_SQL = f"""
WITH e AS ({_ENTRIES_SQL}),
first AS (SELECT dataset, path, arg_min(object_path, (manifest_name, d_pos, e_pos)) AS object_path,
                 min((manifest_name, d_pos, e_pos)) AS k FROM e GROUP BY ALL)
SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY k) - 1 AS INTEGER) AS file_pos, path, object_path
FROM first
"""

_EVENT_FILES_SQL = """(SELECT DISTINCT source_file, run, luminosityBlock, event FROM
    (SELECT source_file, run, luminosityBlock, event FROM scouting_events
     UNION ALL SELECT source_file, run, luminosityBlock, event FROM l1nano_events))"""

_CENSUS_SQL = f"""
files AS (SELECT DISTINCT dataset, path FROM ({_ENTRIES_SQL})),
counts AS (SELECT source_file AS path, count(*) AS n FROM {_EVENT_FILES_SQL} GROUP BY ALL),
census AS (SELECT f.dataset, f.path, coalesce(c.n, 0) AS n_events,
                  CASE WHEN l.path IS NULL THEN 'missing' WHEN coalesce(c.n, 0) > 0 THEN 'ok' ELSE 'bad' END AS status,
                  l.size_bytes
           FROM files f LEFT JOIN file_listing l USING (path) LEFT JOIN counts c USING (path))"""

FILE_CENSUS_SQL = f"WITH {_CENSUS_SQL}\nSELECT dataset, path, n_events, status, size_bytes FROM census"

SCAN_TOLERANT_SQL = f"""
WITH {_CENSUS_SQL},
ev AS (SELECT c.dataset, e.run, e.luminosityBlock, e.event FROM census c JOIN {_EVENT_FILES_SQL} e
       ON e.source_file = c.path WHERE c.status = 'ok'),
n_ev AS (SELECT dataset, count(*) AS n_events FROM (SELECT DISTINCT * FROM ev) GROUP BY ALL)
SELECT c.dataset, count(*) AS n_listed, count(*) FILTER (WHERE status = 'ok') AS n_read,
       count(*) FILTER (WHERE status != 'ok') AS n_skipped, coalesce(any_value(n_ev.n_events), 0) AS n_events
FROM census c LEFT JOIN n_ev USING (dataset) GROUP BY c.dataset
"""

LIMIT_FILES_SQL = f"""
WITH files AS ({MANIFEST_LOAD_SQL}),
chosen AS (SELECT dataset, path FROM files WHERE file_pos < 3),
ev AS (SELECT DISTINCT c.dataset, e.run, e.luminosityBlock, e.event FROM chosen c
       JOIN {_EVENT_FILES_SQL} e ON e.source_file = c.path)
SELECT c.dataset, count(DISTINCT c.path) AS n_files,
       coalesce((SELECT count(*) FROM ev WHERE ev.dataset = c.dataset), 0) AS n_events
FROM chosen c GROUP BY c.dataset
"""
