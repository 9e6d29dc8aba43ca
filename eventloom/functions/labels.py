"""Column expressions for label files: label coercion, source slugs and series ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.functions.text import blank_to_null, col_of, collapse_ws, is_blank, slug, trim_ws, url_host, url_without_query


def coerce_label(c: str | Column) -> Column:
    """0 or 1 from label text: trimmed, a trailing '.0' removed; anything else is NULL."""
    t = F.regexp_replace(trim_ws(c), r"\.0$", "")
    return F.when(t.isin("0", "1"), t.cast("int"))


def label_col(label: str = "label", fallback: str = "is_community_event") -> Column:
    """The valid label, else the valid ``is_community_event``, else NULL."""
    return F.coalesce(coerce_label(label), coerce_label(fallback))


def _nonblank_slug(c: Column) -> Column:
    s = slug(c)
    return F.when((F.length(s) > 0) & ~s.isin("nan", "none"), s)


def source_slug_col(source: str = "source", url: str = "url", source_file: str = "_source_file") -> Column:
    """First non-blank of: slug of the source, of the URL host (no 'www.'), of the
    file name without extension; else 'unknown'."""
    host = F.regexp_replace(url_host(url), r"^www\.", "")
    stem = F.regexp_replace(F.regexp_replace(col_of(source_file), r"^.*[/\\]", ""), r"\.[^.]*$", "")
    return F.coalesce(_nonblank_slug(col_of(source)), _nonblank_slug(host), _nonblank_slug(stem), F.lit("unknown"))


def _plain(c: str | Column) -> Column:
    """Lowercased, white space collapsed, trimmed, then reduced to a-z, 0-9 and space."""
    return F.regexp_replace(collapse_ws(F.lower(F.coalesce(col_of(c), F.lit("")))), "[^a-z0-9 ]", "")


def series_id_col(uid: str = "uid", url: str = "url", title: str = "title", location: str = "location") -> Column:
    """Trimmed uid; else the URL without query, fragment and trailing slashes; else
    plain title and location joined by '|'.  Blank keys fall through."""
    u = F.when(~is_blank(url), url_without_query(col_of(url)))
    return F.coalesce(blank_to_null(uid), F.when(F.length(trim_ws(u)) > 0, u),
                      F.concat(_plain(title), F.lit("|"), _plain(location)))


def dedupe_key_col() -> Column:
    """'url:' and the lowercased trimmed URL, else 'tss:' and title|start|source."""
    url_key = F.concat(F.lit("url:"), F.lower(trim_ws("url")))
    tss = F.concat(F.lit("tss:"), F.concat_ws("|", F.coalesce(F.lower(trim_ws("title")), F.lit("")),
                                              F.coalesce(trim_ws("start"), F.lit("")),
                                              F.coalesce(F.lower(trim_ws("source")), F.lit(""))))
    return F.when(~is_blank("url"), url_key).otherwise(tss)
