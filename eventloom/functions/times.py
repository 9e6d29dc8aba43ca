"""Column expressions for event times.

Raw start and end values arrive as text in several forms.  The accepted forms
are ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``, either optionally
followed by ``Z`` or a ``+HH:MM``/``-HH:MM`` offset, and a bare date
(midnight).  Anything else reads as NULL.

Every result is computed on ``TIMESTAMP_NTZ`` values and explicit zones, so it
does not depend on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventloom.functions.text import col_of

SITE_ZONE = "America/Chicago"

_TIME_RE = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
            r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|[+-][0-9]{2}:[0-9]{2})?)?\z")



@dataclass(frozen=True)
class ParsedTime:
    """Parts of one parsed time value.

    ``wall`` is the written clock time (offset ignored), ``offset_s`` the
    offset in seconds (NULL for naive values) and ``ok`` whether the text had
    an accepted form and a valid date.
    """

    wall: Column
    offset_s: Column

    def utc_wall(self, zone: str = SITE_ZONE) -> Column:
        """UTC wall clock: zoned values by their offset, naive ones read in ``zone``."""
        return F.when(self.offset_s.isNotNull(),
                      epoch_to_ntz(ntz_epoch(self.wall) - self.offset_s)).otherwise(
            F.convert_timezone(F.lit(zone), F.lit("UTC"), self.wall))

    def local(self, zone: str = SITE_ZONE) -> Column:
        """Site wall clock: zoned values converted to ``zone``, naive ones kept."""
        return F.when(self.offset_s.isNotNull(),
                      F.convert_timezone(F.lit("UTC"), F.lit(zone),
                                         epoch_to_ntz(ntz_epoch(self.wall) - self.offset_s))
                      ).otherwise(self.wall)

    def utc_instant(self, zone: str = SITE_ZONE) -> Column:
        """The instant as a ``TIMESTAMP``."""
        return F.timestamp_seconds(ntz_epoch(self.utc_wall(zone)))


def parse_time(raw: str | Column) -> ParsedTime:
    """Parse raw time text; the accepted forms have fixed positions after a format check."""
    c = col_of(raw)
    matched = F.coalesce(c.rlike(_TIME_RE), F.lit(False))
    has_time = F.length(c) > 10

    def num(pos: int, n: int, time_part: bool = False) -> Column:
        v = F.substring(c, pos, n).try_cast("int")
        return F.when(has_time, v).otherwise(F.lit(0)) if time_part else v

    wall = F.when(matched, F.try_make_timestamp_ntz(
        num(1, 4), num(6, 2), num(9, 2), num(12, 2, True), num(15, 2, True),
        num(18, 2, True).cast("decimal(8,6)")))
    off = F.substring(c, 20, 6)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_s = (F.when(~matched | (off == ""), F.lit(None).cast("long"))
             .when(off == "Z", F.lit(0).cast("long"))
             .otherwise((sign * (F.substring(off, 2, 2).try_cast("int") * 3600
                                 + F.substring(off, 5, 2).try_cast("int") * 60)).cast("long")))
    return ParsedTime(wall=wall, offset_s=F.when(wall.isNotNull(), off_s))


def with_time(df, raw: str, prefix: str, zone: str = SITE_ZONE, utc: bool = False):
    """Adds ``{prefix}_wall``, ``{prefix}_off``, ``{prefix}_local`` (and ``{prefix}_utcwall``).

    The parsed parts are materialized once so later expressions refer to them
    instead of re-parsing the text.
    """
    p = parse_time(raw)
    df = df.withColumn(f"{prefix}_wall", p.wall).withColumn(f"{prefix}_off", p.offset_s)
    q = ParsedTime(F.col(f"{prefix}_wall"), F.col(f"{prefix}_off"))
    df = df.withColumn(f"{prefix}_local", q.local(zone))
    if utc:
        df = df.withColumn(f"{prefix}_utcwall", q.utc_wall(zone))
    return df


def ntz_epoch(ntz: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a ``TIMESTAMP_NTZ`` (its value read as UTC).

    Built from the date and clock fields, so no session time zone takes part
    (zone-aware functions would shift wall times inside that zone's DST gaps).
    """
    return (F.unix_date(F.to_date(ntz)).cast("long") * 86400 + F.hour(ntz) * 3600 + F.minute(ntz) * 60
            + F.second(ntz))


def epoch_to_ntz(epoch: Column) -> Column:
    """The ``TIMESTAMP_NTZ`` wall clock of an epoch second read in UTC (no session zone involved)."""
    day = F.date_from_unix_date(F.floor(epoch / 86400).cast("int"))
    secs = epoch - F.floor(epoch / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(secs / 3600).cast("int"),
                                F.floor((secs % 3600) / 60).cast("int"), (secs % 60).cast("decimal(8,6)"))


def clock_text(ntz: Column, pattern: str = "date") -> Column:
    """Zone-free text of a wall clock: 'date' YYYY-MM-DD, 'hh' 01-12, 'mm', 'ampm', or 'datetime' YYYY-MM-DD HH:MM."""
    date = F.date_format(F.to_date(ntz), "yyyy-MM-dd")
    if pattern == "date":
        return date
    if pattern == "hh":
        return F.lpad(((F.hour(ntz) + 11) % 12 + 1).cast("string"), 2, "0")
    if pattern == "mm":
        return F.lpad(F.minute(ntz).cast("string"), 2, "0")
    if pattern == "ampm":
        return F.when(F.hour(ntz).isNull(), F.lit(None)).when(F.hour(ntz) < 12, F.lit("am")).otherwise(F.lit("pm"))
    return F.concat(date, F.lit(" "), F.lpad(F.hour(ntz).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(ntz).cast("string"), 2, "0"))


def local_time(raw: str | Column, zone: str = SITE_ZONE) -> Column:
    return parse_time(raw).local(zone)


def wall_time(raw: str | Column) -> Column:
    return parse_time(raw).wall


def local_epoch(raw: str | Column, zone: str = SITE_ZONE) -> Column:
    """Epoch of the site wall clock of a raw time text (wall clock read as UTC), or NULL.

    Computed from the text's digits with every term referring to the raw column
    itself, so however often the optimizer substitutes this expression its size
    stays linear.  Zoned values are shifted by the zone's offset at their instant.
    """
    c = col_of(raw)
    matched = F.coalesce(c.rlike(_TIME_RE), F.lit(False))
    has_time = F.length(c) > 10

    def num(pos: int, n: int, time_part: bool = False) -> Column:
        v = F.substring(c, pos, n).try_cast("int")
        return F.when(has_time, v).otherwise(F.lit(0)) if time_part else v

    y, mo, d = num(1, 4), num(6, 2), num(9, 2)
    h, mi, sec = num(12, 2, True), num(15, 2, True), num(18, 2, True)
    valid = matched & F.try_make_timestamp_ntz(y, mo, d, h, mi, sec.cast("decimal(8,6)")).isNotNull()
    day = F.unix_date(F.to_date(F.try_make_timestamp_ntz(y, mo, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))))
    wall = day.cast("long") * 86400 + h * 3600 + mi * 60 + sec
    off = F.substring(c, 20, 6)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_s = (F.when(off == "", F.lit(None).cast("long")).when(off == "Z", F.lit(0).cast("long"))
             .otherwise((sign * (F.substring(off, 2, 2).try_cast("int") * 3600
                                 + F.substring(off, 5, 2).try_cast("int") * 60)).cast("long")))
    shifted = F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(wall - off_s), zone))
    return F.when(valid, F.when(off_s.isNull(), wall).otherwise(shifted))
