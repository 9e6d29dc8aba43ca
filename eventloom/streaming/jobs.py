"""Streaming jobs: the latest good fetch per URL, and incremental curation.

Both read their table as a file stream and keep a keyed aggregate whose
value does not depend on arrival order (``max_by``/``min_by`` over a total
order), so batching, late rows and restarts give the same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.text import blank_to_null, trim_ws
from eventloom.operators import scoring
from eventloom.plans.curation import enriched_events, scored_events, select_publishable
from eventloom.plans.publishing import new_posts
from eventloom.sources import ledger as store
from eventloom.sources.tables import deal, read_table, table_path
from eventloom.streaming.changelog import current_table, run_changelog, work_folder


def stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single stored file as a
    one-file glob in its folder (a file stream lists a folder or a glob)."""
    name = path.rstrip("/")
    return name[:-1] + "[" + name[-1] + "]" if name.endswith(".parquet") else path


def file_stream(spark: SparkSession, path: str, schema, max_files: int = 1000) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(stream_path(path))


def latest_fetch_aggs():
    ok = (F.col("status") == 200) & F.col("body").isNotNull()
    return [F.max_by(F.when(ok, F.struct("doc_id", "fetched_at")), F.when(ok, F.struct("fetched_at", "doc_id")))
            .alias("latest"), F.count(F.lit(1)).alias("n_fetches")]


def latest_fetches(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Streams fetches from ``source`` and returns the latest good fetch per URL."""
    schema = spark.read.parquet(source).schema
    stream = file_stream(spark, source, schema)
    run_changelog(stream, "url", latest_fetch_aggs(), f"{work}/table", f"{work}/checkpoint")
    cur = current_table(spark, f"{work}/table", "url")
    return (cur.filter(F.col("latest").isNotNull())
            .select("url", F.col("latest.doc_id").alias("doc_id"), F.col("latest.fetched_at").alias("fetched_at"),
                    "n_fetches"))


def latest_fetch_per_url(spark: SparkSession, root: str) -> DataFrame:
    return latest_fetches(spark, table_path(root, "fetched_pages"), work_folder(spark, "latest-fetch"))


def curation_stream(events: DataFrame, model, rules, venues) -> DataFrame:
    """Curated, publishable rows of a stream with their publish key."""
    key = F.coalesce(blank_to_null("uid"), blank_to_null("event_id"))
    keyed = events.withColumn("publish_key", key).filter(F.col("publish_key").isNotNull())
    return enriched_events(select_publishable(scored_events(keyed, model)), rules, venues)


def publish_batches(spark: SparkSession, ledger: str, writer: str = "curation"):
    """Adds each batch's publish keys to the snapshot ledger as drafts, except those that it holds already."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        current = store.read_current(spark, ledger)
        if current is None:
            current = spark.createDataFrame([], "post_id long, uid string, title string, status string")
        keys = batch.select(F.col("publish_key").alias("_key"), trim_ws("kept.title").alias("title"))
        store.add_batch(new_posts(keys, current), ledger, f"{writer}-{batch_id:010d}")

    return publish


def curate_stream(spark: SparkSession, source: str, root: str, work: str, version: str = scoring.DEFAULT_VERSION,
                  ledger: str | None = None) -> DataFrame:
    """Curates rows streamed from ``source``; each publish key keeps its first row
    by (scraped_at, row_id) over the whole stream.

    New keys go to the snapshot ledger in the folder ``ledger`` with every batch.
    A key's post stays as it is when an earlier row of the same event arrives late.
    """
    model = scoring.load_model(read_table(spark, root, "model_terms"), version)
    rules, venues = read_table(spark, root, "keyword_rules"), read_table(spark, root, "venues")
    schema = spark.read.parquet(source).schema
    # A file is read by few tasks however many events it holds, so they are dealt out before the costly steps.
    stream = curation_stream(deal(file_stream(spark, source, schema)), model, rules, venues)
    first = F.min_by(F.struct("row_id", "paid_status", "venue_id", "title"), F.struct("scraped_at", "row_id")).alias("kept")
    run_changelog(stream, "publish_key", [first], f"{work}/kept", f"{work}/checkpoint", then=publish_batches(spark, ledger) if ledger else None)
    cur = current_table(spark, f"{work}/kept", "publish_key")
    return cur.select("publish_key", F.col("kept.row_id").alias("row_id"), F.col("kept.paid_status").alias("paid_status"),
                      F.col("kept.venue_id").alias("venue_id"))


def curate_incrementally(spark: SparkSession, root: str, version: str = scoring.DEFAULT_VERSION) -> DataFrame:
    """Curates all stored events as a stream and publishes them to a ledger that continues the stored one."""
    work = work_folder(spark, "curate")
    store.write_next(read_table(spark, root, "publish_ledger"), f"{work}/ledger")
    return curate_stream(spark, table_path(root, "raw_events"), root, work, version, f"{work}/ledger")
