"""Stored tables of the curation service and their expected columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each stored table must have; a run whose table lacks one is rejected.
TABLE_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_events": ("row_id", "run_id", "source", "uid", "event_id", "title", "description",
                   "location", "start", "end", "url", "category", "cost", "source_page",
                   "source_ics", "created", "scraped_at"),
    "fetched_pages": ("doc_id", "url", "source", "kind", "status", "body", "fetched_at"),
    "linked_pages": ("doc_id", "url", "source", "kind", "status", "body", "fetched_at"),
    "calendar_checks": ("check_id", "url", "status", "checked_at"),
    "label_rows": ("row_id", "_source_file", "event_id", "uid", "title", "description",
                   "location", "start", "url", "source", "label", "is_community_event",
                   "weak_label", "label_source"),
    "label_files": ("file_id", "filename", "content"),
    "event_scores": ("row_id", "model_version", "event_id", "series_id", "source", "title",
                     "description", "label", "label_source", "split", "decision_score"),
    "publish_ledger": ("post_id", "calendar", "uid", "title", "status", "start_date",
                       "start_hour", "start_minute", "start_ampm", "srow", "erow",
                       "location_id", "tag_ids", "media_id", "modified_at"),
    "media_library": ("media_id", "sha256", "slug", "source_url", "uploaded_at"),
    "media_files": ("file_id", "filename", "content", "event_title"),
    "rewrite_cache": ("cache_key", "description", "writer", "created_at"),
    "sources": ("source_id", "display_name", "start_urls", "allowed_domains", "listing",
                "detail", "enabled", "timezone"),
    "venues": ("venue_id", "ordinal", "canonical_name", "aliases", "city", "state", "address"),
    "keyword_rules": ("rule_set", "ordinal", "name", "terms"),
    "model_terms": ("model_version", "kind", "feature", "idf", "scale", "weight"),
}

# Small configuration tables whose rows may repeat as exact copies.
CONFIG_TABLES = ("sources", "venues", "keyword_rules", "model_terms")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def validate_columns(df: DataFrame, name: str) -> DataFrame:
    missing = [c for c in TABLE_COLUMNS.get(name, ()) if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; configuration tables lose exact copies."""
    df = validate_columns(spark.read.parquet(table_path(root, name)), name)
    if name in CONFIG_TABLES:
        df = df.dropDuplicates()
    return df


def deal(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows dealt to all shuffle partitions of the session, for work that costs far more than moving them.

    With the number left out, adaptive execution would merge partitions by their size in bytes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small configuration table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; it is expected to be small")
    return rows
