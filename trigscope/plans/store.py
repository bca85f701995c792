"""A clean event store built from the raw event tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import objects as O
from ..session import new_output_dir
from ..sources.tables import EVENT_KEY, read_back
from .common import l1nano, scouting
from .sql_text import KEY

UNEVEN, NULLS = "lists of one collection differ in length", "a list holds a null"
SOURCES = {"scouting": scouting, "l1nano": l1nano}
# Events fall into this many classes by the hash of their key, which bounds the list of classes with repeated events.
KEY_CLASSES = 1 << 20


def collections(df: DataFrame) -> dict[str, list[str]]:
    """List columns by collection, which is their name up to the first underscore."""
    found: dict[str, list[str]] = {}
    for f in df.schema:
        if isinstance(f.dataType, T.ArrayType):
            found.setdefault(f.name.partition("_")[0], []).append(f.name)
    return found


def fault(df: DataFrame) -> Column:
    """Why an event can't be used, or null.  A list that the event's format lacks is no fault."""
    groups = collections(df)
    false = F.lit(False)
    uneven = [F.size(first) != F.size(c) for first, *rest in groups.values() for c in rest]
    nulls = [F.exists(c, lambda x: x.isNull()) for columns in groups.values() for c in columns]
    any_of = lambda tests: reduce(or_, [F.coalesce(t, false) for t in tests], false)
    return F.when(any_of(uneven), UNEVEN).when(any_of(nulls), NULLS)


def without_copies(raw: DataFrame) -> DataFrame:
    """Every distinct row once; ``n_rows`` tells how often it came.

    Copies are equal in every column, but comparing whole rows shuffles whole events, and most come once.  A look at
    the keys alone finds the classes in which a key comes again, and only rows of those classes are compared.  The
    classes are few enough to send to every task at any table size.  Where repeated events outnumber them, most rows are compared.
    """
    key = F.xxhash64(*EVENT_KEY)
    class_of = lambda k: F.pmod(k, F.lit(KEY_CLASSES))
    repeated = raw.groupBy(key.alias("_key")).agg(F.count("*").alias("n")).where("n > 1").select(class_of(F.col("_key")).alias("_class")).distinct()
    classed = raw.withColumn("_class", class_of(key))
    single = classed.join(F.broadcast(repeated), "_class", "left_anti").select(*raw.columns, F.lit(1).cast("bigint").alias("n_rows"))
    # Copies collapse within each task before the shuffle.
    compared = classed.join(F.broadcast(repeated), "_class", "left_semi").groupBy(*raw.columns).agg(F.count("*").alias("n_rows"))
    return single.unionByName(compared)


def save_event_store(spark: SparkSession, root: str) -> tuple[str, DataFrame]:
    """Write every event of both tables once; returns the folder and an account of all raw rows by run.

    The folders ``scouting`` and ``l1nano`` are read with :func:`stored_events` and :func:`quarantined_events`.
    ``n_rows`` tells how many raw rows an event had.  Fails if the events read back don't stand for every raw row.
    """
    out, accounts = new_output_dir(spark, "event_store"), []
    for source, read in SOURCES.items():
        raw = read(spark, root)
        events = without_copies(raw).withColumn("fault", fault(raw))
        events = events.withColumn("faulty", F.col("fault").isNotNull())
        events.write.partitionBy("faulty", "dataset").parquet(f"{out}/{source}")
        back = spark.read.schema(events.schema).parquet(f"{out}/{source}")
        held, given = back.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0], raw.count()
        if held != given:
            raise RuntimeError(f"the stored {source} events stand for {held} of {given} rows")
        accounts.append(account(back).select(F.lit(source).alias("source"), "*"))
    return out, reduce(DataFrame.unionByName, accounts)


def stored_events(spark: SparkSession, out: str, source: str) -> DataFrame:
    """The good events of a store.  A filter on ``dataset`` reads that dataset's folder alone."""
    return read_back(spark, f"{out}/{source}").where("not cast(faulty as boolean)").drop("faulty", "fault")


def quarantined_events(spark: SparkSession, out: str, source: str) -> DataFrame:
    """The events set aside from a store, each with its ``fault``."""
    return read_back(spark, f"{out}/{source}").where("cast(faulty as boolean)").drop("faulty")


def account(events: DataFrame) -> DataFrame:
    """Rows, copies, faulty and stored events by dataset and run, and the luminosity blocks that are stored."""
    blocks = events.groupBy("dataset", "run", "luminosityBlock").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_events"), F.count_if(~F.col("faulty")).alias("n_stored"))
    # Ranges are grouped by the columns that their places are dealt by, so they form without another shuffle.
    run = ("dataset", "run", "_stored")
    # Among consecutive numbers, the number less its place in order stays the same.
    place = F.row_number().over(Window.partitionBy(*run).orderBy("luminosityBlock"))
    placed = blocks.withColumn("_stored", F.col("n_stored") > 0).withColumn("_range", F.when(F.col("_stored"), F.col("luminosityBlock") - place))
    ranges = placed.groupBy(*run, "_range").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_events").alias("n_events"), F.sum("n_stored").alias("n_stored"),
        F.when(F.col("_range").isNotNull(), F.struct(F.min("luminosityBlock").alias("first"), F.max("luminosityBlock").alias("last"))).alias("block"))
    n_rows, n_events, n_stored = (F.sum(c) for c in ("n_rows", "n_events", "n_stored"))
    return ranges.groupBy("dataset", "run").agg(
        n_rows.alias("n_rows"), (n_rows - n_events).alias("n_copies"), (n_events - n_stored).alias("n_faulty"), n_stored.alias("n_stored"),
        F.sort_array(F.collect_list("block")).alias("blocks"))


def build_event_store(spark: SparkSession, root: str) -> DataFrame:
    """Write one clean store of all events, set faulty ones aside, and account for every raw row by run."""
    return save_event_store(spark, root)[1]


# ---------------------------------------------------------------- DuckDB restatement


def _source_sql(source: str, table: str, collections_of: dict[str, tuple[str, ...]]) -> str:
    uneven = [f"len({c}_{fields[0]}) != len({c}_{f})" for c, fields in collections_of.items() for f in fields[1:]]
    nulls = [f"list_count({c}_{f}) < len({c}_{f})" for c, fields in collections_of.items() for f in fields]
    return (f"SELECT '{source}' AS source, dataset, run, luminosityBlock, count(*) AS n, bool_or({' OR '.join(uneven + nulls)}) AS faulty "
            f"FROM {table} GROUP BY dataset, {KEY}")


_ONLINE = {c: f for c, f in O.COLLECTION_FIELDS.items() if c.startswith(("L1", "Scouting"))}
_OFFLINE = {c: f for c, f in O.COLLECTION_FIELDS.items() if not c.startswith("Scouting")}
BUILD_EVENT_STORE_SQL = f"""
WITH e AS ({_source_sql('scouting', 'scouting_events', _ONLINE)} UNION ALL {_source_sql('l1nano', 'l1nano_events', _OFFLINE)}),
b AS (SELECT DISTINCT source, dataset, run, luminosityBlock AS b FROM e WHERE NOT faulty),
g AS (SELECT *, b - row_number() OVER (PARTITION BY source, dataset, run ORDER BY b) AS g FROM b),
r AS (SELECT source, dataset, run, {{'first': min(b), 'last': max(b)}} AS r FROM g GROUP BY source, dataset, run, g),
l AS (SELECT source, dataset, run, list(r ORDER BY r) AS blocks FROM r GROUP BY ALL)
SELECT source, dataset, run, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n - 1) AS BIGINT) AS n_copies, count(*) FILTER (WHERE faulty) AS n_faulty,
       count(*) FILTER (WHERE NOT faulty) AS n_stored, coalesce(any_value(blocks), []) AS blocks
FROM e LEFT JOIN l USING (source, dataset, run) GROUP BY ALL
"""
