"""DuckDB expressions shared by the reference SQL of several jobs.

Each function returns SQL text for one column expression; the jobs' reference
statements are built from them so that the same rule is written once.
"""

from __future__ import annotations

TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?$"


def blank_to_null(c: str) -> str:
    return f"nullif(trim({c}), '')"


def wall(c: str) -> str:
    """Written clock time of a raw time text (offset ignored), NULL if not an accepted form."""
    return (f"(CASE WHEN regexp_matches({c}, '{TIME_FORM}') THEN "
            f"(CASE WHEN length({c}) = 10 THEN try_cast(try_cast({c} AS DATE) AS TIMESTAMP) "
            f"ELSE try_strptime(replace(substr({c}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) END)")


def offset_s(c: str) -> str:
    """Offset in seconds of a zoned time text, NULL for naive or invalid text."""
    o = f"substr({c}, 20)"
    return (f"(CASE WHEN {wall(c)} IS NULL OR {o} = '' THEN NULL WHEN {o} = 'Z' THEN 0 "
            f"ELSE (CASE WHEN substr({o}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
            f"(CAST(substr({o}, 2, 2) AS INT) * 3600 + CAST(substr({o}, 5, 2) AS INT) * 60) END)")


def local(c: str, zone: str = "America/Chicago") -> str:
    """Site wall clock: zoned values converted to the zone, naive ones kept."""
    return (f"(CASE WHEN {offset_s(c)} IS NULL THEN {wall(c)} ELSE "
            f"timezone('{zone}', timezone('UTC', {wall(c)} - to_seconds({offset_s(c)}))) END)")


def utc_wall(c: str, zone: str = "America/Chicago") -> str:
    """UTC wall clock: zoned by offset, naive read in the zone (earlier instant when repeated)."""
    naive = f"timezone('UTC', timezone('{zone}', {wall(c)}))"
    earlier = f"({naive} - INTERVAL 1 HOUR)"
    pick = (f"(CASE WHEN timezone('{zone}', timezone('UTC', {earlier})) = {wall(c)} "
            f"THEN {earlier} ELSE {naive} END)")
    return f"(CASE WHEN {offset_s(c)} IS NULL THEN {pick} ELSE {wall(c)} - to_seconds({offset_s(c)}) END)"


def url_without_query(c: str) -> str:
    return f"regexp_replace(regexp_replace({c}, '[?#].*$', ''), '/+$', '')"


def slug(c: str, sep: str = "_") -> str:
    return (f"regexp_replace(regexp_replace(lower({c}), '[^a-z0-9]+', '{sep}', 'g'), "
            f"'^{sep}+|{sep}+$', '', 'g')")


def coerce_label(c: str) -> str:
    t = f"regexp_replace(trim({c}), '\\.0$', '')"
    return f"(CASE WHEN {t} IN ('0', '1') THEN CAST({t} AS INT) END)"


def confidence(score: str) -> str:
    return f"(1.0 / (1.0 + exp(-abs({score}))))"
