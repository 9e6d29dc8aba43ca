"""A publish ledger kept as numbered Parquet snapshots and batches added to them.

Parquet has no in-place update, so every change writes a new snapshot folder
``{base}/snapshot=NNNNNNNN`` and readers take the newest folder that holds a
``_SUCCESS`` marker.  A job therefore never overwrites the snapshot it is
reading, and a failed write leaves the previous snapshot current.  One writer
at a time is assumed.

A stream adds rows in named batches instead, ``{base}/added=NNNNNNNN/{name}-{attempt}``
on top of snapshot N, so that its work follows the batch and not the ledger.  A name
counts once however often its batch is run, and a new snapshot takes in all batches
before it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_SNAP = re.compile(r"snapshot=(\d{8})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed(spark: SparkSession, folder: str) -> list[str]:
    """Names of the completely written tables in a folder, in order."""
    fs, p, jvm = _fs(spark, folder)
    found = [st.getPath() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(f.getName() for f in found if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_SUCCESS")))


def write_once(rows: DataFrame, folder: str, name: str) -> bool:
    """Writes a batch under its name unless that has been done; an earlier failed attempt stays unread."""
    if any(found.rpartition("-")[0] == name for found in committed(rows.sparkSession, folder)):
        return False
    rows.write.parquet(f"{folder}/{name}-{uuid.uuid4().hex}")
    return True


def snapshots(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the committed snapshots under ``base``, ascending."""
    return [int(m.group(1)) for m in map(_SNAP.search, committed(spark, base)) if m]


def snapshot_path(base: str, n: int) -> str:
    return f"{base.rstrip('/')}/snapshot={n:08d}"


def _added(spark: SparkSession, base: str) -> tuple[int, str, list[str]]:
    """The newest snapshot (0: none), the folder of batches on top of it and their names."""
    newest = max(snapshots(spark, base), default=0)
    folder = f"{base.rstrip('/')}/added={newest:08d}"
    return newest, folder, committed(spark, folder)


def read_current(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest snapshot with all batches added since; None for a ledger without rows."""
    newest, folder, names = _added(spark, base)
    snapshot = spark.read.parquet(snapshot_path(base, newest)) if newest else None
    if not names:
        return snapshot
    added = spark.read.parquet(*[f"{folder}/{name}" for name in names])
    return added if snapshot is None else snapshot.unionByName(added, allowMissingColumns=True)


def add_batch(rows: DataFrame, base: str, name: str, most: int = 50) -> bool:
    """Adds a batch of rows unless it is there already; every ``most`` batches become a new snapshot."""
    spark = rows.sparkSession
    newest, folder, names = _added(spark, base)
    taken_in = committed(spark, f"{base.rstrip('/')}/added={newest - 1:08d}") if newest else []
    new = all(found.rpartition("-")[0] != name for found in taken_in) and write_once(rows, folder, name)
    if new and len(names) + 1 >= most:
        write_next(read_current(spark, base), base)
    return new


def write_next(df: DataFrame, base: str) -> str:
    """Writes ``df`` as the next snapshot and returns its folder."""
    snaps = snapshots(df.sparkSession, base)
    path = snapshot_path(base, (snaps[-1] + 1) if snaps else 1)
    df.write.mode("errorifexists").parquet(path)
    return path
