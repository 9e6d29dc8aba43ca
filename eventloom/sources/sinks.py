"""Writing job outputs.

Every output goes to a folder named by the caller (a run, a batch, a
snapshot number), so a rerun replaces exactly its own folder and never a
folder that another plan may be reading.  Writes are whole-folder Parquet
(or JSON Lines) writes committed by Spark's output committer, which is what
makes a retried or restarted job safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventloom.sources.tables import table_path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    df.write.mode(mode).format(fmt).save(path)
    return path


def write_run_table(df: DataFrame, out: str, name: str, run_id: str) -> str:
    """``{out}/{name}/run_id={run_id}``: one folder per run, replaced on rerun."""
    return write_table(df, f"{out.rstrip('/')}/{name}/run_id={run_id}")


def write_partitioned(df: DataFrame, path: str, *cols: str) -> str:
    """One sub-folder per value of ``cols``; only the partitions present are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
    return path


def write_named(df: DataFrame, root: str, name: str) -> str:
    """A table stored like the inputs: ``{root}/{name}.parquet``."""
    return write_table(df, table_path(root, name))
