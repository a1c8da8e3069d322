"""Table sets published as versions that readers switch to at once.

A snapshot's manifest has one row per table: how many rows it has, the highest id
ever given out, and the Parquet files or folders that hold its rows.  A snapshot that adds
rows to a table lists the stored files and the new ones, so a batch costs its own
size; one that changes a table lists the table as written anew.  Tables that a
snapshot doesn't touch keep their files.

The manifest is written after all tables, and readers find tables only through
it, so a half-written set is never visible.  Publishing adds an entry to the
publication log; the entry with the highest number names the current snapshot.
Two writers that start from the same snapshot can't both succeed: the second one
gets a :class:`Conflict` instead of dropping what the first one added.

The highest id of a table stays on record when rows are deleted, so ids that count
up from it are never used twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructField, StructType, TimestampType

from agora.schemas import TABLES
from agora.sources.tables import read_table, table_path

MANIFEST = StructType([
    StructField("table_name", StringType()),
    StructField("rows", LongType()),
    StructField("max_id", LongType()),
    StructField("paths", ArrayType(StringType())),
])
PUBLICATIONS = StructType([
    StructField("number", LongType()),
    StructField("snapshot", StringType()),
    StructField("batches", MapType(StringType(), LongType())),
    StructField("published_at", TimestampType()),
])

# A table in more parts than this is written anew when rows are added.
MAX_PARTS = 100
# Tables of one snapshot that are written at the same time.
WRITERS = 4


class Conflict(RuntimeError):
    """Another snapshot was published since the one that this one builds on."""


@dataclass(frozen=True)
class Stored:
    """A table as its manifest lists it."""

    rows: int
    max_id: int | None
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Publication:
    """``batches`` has the last micro-batch of each stream that the snapshot includes."""

    number: int
    snapshot: str
    batches: dict[str, int]


# What a folder is at before its first publication.
NOTHING = Publication(0, "", {})


def stored_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, Stored]:
    """The tables kept as files in ``root``, in the form of a manifest."""
    found = {}
    for name in names:
        table = read_table(spark, root, name)
        high = F.max("id") if "id" in table.columns else F.lit(None).cast("long")
        rows, max_id = table.agg(F.count(F.lit(1)), high).first()
        found[name] = Stored(rows, max_id, (table_path(root, name),))
    return found


def read_stored(spark: SparkSession, name: str, stored: Stored) -> DataFrame:
    """The rows of a table from all of its parts."""
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return reader.parquet(*stored.paths)


def write_snapshot(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame] | None = None,
    partition_by: dict[str, list[str]] | None = None,
    base: dict[str, Stored] | None = None,
    appended: dict[str, DataFrame] | None = None,
) -> str:
    """Write a snapshot and return its folder.

    ``tables`` are written whole, ``appended`` holds rows to add to tables of ``base``, and
    the other tables of ``base`` keep their files.  The highest ids of ``base`` stay on record.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{root.rstrip('/')}/snapshots/{stamp}-{uuid.uuid4().hex[:8]}"
    base, whole, added = base or {}, dict(tables or {}), dict(appended or {})
    for name in list(added):
        if name in base and len(base[name].paths) >= MAX_PARTS:
            whole[name] = read_stored(spark, name, base[name]).unionByName(added.pop(name))

    def write(name: str, df: DataFrame) -> Stored:
        # Row count and highest id are gathered while the table is written.
        stats = Observation(f"snapshot_{name}")
        high = F.max("id") if "id" in df.columns else F.lit(None).cast("long")
        observed = df.observe(stats, F.count(F.lit(1)).alias("rows"), high.alias("max_id"))
        writer = observed.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        path = f"{folder}/{name}"
        writer.parquet(path)
        before = base.get(name, Stored(0, None, ()))
        known = [x for x in (stats.get["max_id"], before.max_id) if x is not None]
        kept = before if name in added else Stored(0, None, ())
        return Stored(kept.rows + stats.get["rows"], max(known, default=None), (*kept.paths, path))

    with ThreadPoolExecutor(WRITERS) as pool:
        jobs = {name: pool.submit(inheritable_thread_target(spark)(write), name, df) for name, df in {**whole, **added}.items()}
        entries = base | {name: job.result() for name, job in jobs.items()}
    rows = [(name, x.rows, x.max_id, list(x.paths)) for name, x in entries.items()]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.parquet(f"{folder}/_manifest")
    return folder


def _publications(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PUBLICATIONS).option("recursiveFileLookup", True).parquet(f"{root.rstrip('/')}/publications")


def latest_publication(spark: SparkSession, root: str) -> Publication:
    """The publication that readers see."""
    try:
        # Of entries that two writers numbered alike, every reader picks the same.
        row = _publications(spark, root).orderBy(F.desc("number"), "snapshot").first()
    except AnalysisException as error:  # nothing published yet: the log folder does not exist
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return NOTHING
    return Publication(row["number"], row["snapshot"], row["batches"] or {}) if row else NOTHING


def publish(
    spark: SparkSession, root: str, folder: str, after: Publication | None = None, batch: dict[str, int] | None = None
) -> None:
    """Make ``folder`` the current snapshot.

    ``after`` is the publication that the snapshot builds on; if another one came since,
    :class:`Conflict` is raised and readers keep seeing that one.  ``batch`` names a stream
    and its micro-batch that the snapshot adds.
    """
    last = after or latest_publication(spark, root)
    number = last.number + 1
    entry = [(number, folder, last.batches | (batch or {}), _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
    # A folder for each entry, as two jobs can't write to one folder at the same time.
    spark.createDataFrame(entry, PUBLICATIONS).coalesce(1).write.parquet(
        f"{root.rstrip('/')}/publications/{number:012d}-{uuid.uuid4().hex}"
    )
    if after and latest_publication(spark, root).snapshot != folder:
        raise Conflict(f"{folder} builds on publication {after.number}, which is no longer the current one")


def current_snapshot(spark: SparkSession, root: str) -> str:
    """The most recently published snapshot folder."""
    latest = latest_publication(spark, root)
    if latest == NOTHING:
        raise FileNotFoundError(f"no snapshot published under {root}")
    return latest.snapshot


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")


def listed_tables(spark: SparkSession, folder: str) -> dict[str, Stored]:
    """A snapshot's manifest by table name."""
    rows = manifest(spark, folder).collect()
    return {r["table_name"]: Stored(r["rows"], r["max_id"], tuple(r["paths"])) for r in rows}


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every table of a snapshot, located through its manifest."""
    return {name: read_stored(spark, name, stored) for name, stored in listed_tables(spark, folder).items()}
