"""Enrichment of events: price status, cost sentence, tags, images, venues, exclusions.

Rule tables (tags, images, venues) are small configuration tables.  They are
collected once, with a size check, and turned into column expressions, so each
operator is a narrow projection: no shuffle and no join against the event rows.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions import cues
from eventloom.functions.text import (
    WB_LEFT,
    WB_RIGHT,
    blank_to_null,
    col_of,
    collapse_ws,
    java_quote,
    nonempty,
    trim_ws,
    whole_word,
)
from eventloom.sources.tables import collect_bounded

MAX_RULE_ROWS = 5_000
MAX_VENUE_NAMES = 2_000


# ----------------------------------------------------------------------------
# Rule data
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class KeywordRule:
    ordinal: int
    name: str
    terms: tuple[tuple[str, int], ...]


def load_keyword_rules(rules: DataFrame, rule_set: str) -> list[KeywordRule]:
    """Rules of one set in ordinal order (copies dropped)."""
    rows = collect_bounded(
        rules.filter(F.col("rule_set") == rule_set).select("ordinal", "name", "terms").dropDuplicates(),
        MAX_RULE_ROWS, f"keyword rules '{rule_set}'")
    out = []
    for r in sorted(rows, key=lambda r: (r["ordinal"], r["name"])):
        terms = tuple((t["term"], int(t["weight"] if t["weight"] is not None else 1))
                      for t in (r["terms"] or []) if t["term"])
        out.append(KeywordRule(int(r["ordinal"]), r["name"], terms))
    return out


def keyword_terms(rules: DataFrame, rule_set: str) -> list[str]:
    return [t for rule in load_keyword_rules(rules, rule_set) for t, _ in rule.terms]


def event_text(title="title", description="description", location="location",
               category="category") -> Column:
    """Non-empty title, description, location and category entries, lowercased, joined by spaces."""
    cat = F.array_join(col_of(category), " ") if category is not None else F.lit(None)
    parts = [nonempty(col_of(c)) for c in (title, description, location)] + [nonempty(cat)]
    return F.lower(F.concat_ws(" ", *parts))


# ----------------------------------------------------------------------------
# Price status and cost sentence
# ----------------------------------------------------------------------------

def classify_price(df: DataFrame) -> DataFrame:
    """Adds ``paid_status`` (FREE, PAID or UNKNOWN) and ``is_free`` (true, false or NULL)."""
    return cues.with_price_status(df, "title", "description", "cost")


def cost_text_col(description="description", cost="cost") -> Column:
    """The trimmed cost, else the first description sentence carrying a price or free cue."""
    return F.coalesce(blank_to_null(cost), F.substring(trim_ws(cues.first_cue_sentence(description)), 1, 200))


def extract_cost_text(df: DataFrame) -> DataFrame:
    return df.withColumn("cost_text", cost_text_col())


# ----------------------------------------------------------------------------
# Tags
# ----------------------------------------------------------------------------

def tag_ranking(text: Column, tag_rules: list[KeywordRule], max_tags: int = 5) -> Column:
    """Array of tag names ranked by score (descending), then rule order; at most ``max_tags``.

    A batch of texts is searched at once: a term is only compared where a word starts with its first character.
    """
    names = [r.name for r in tag_rules]
    terms = [(k, [ord(c) for c in t]) for k, r in enumerate(tag_rules) for t, _ in r.terms]

    def word_marks(codes: np.ndarray) -> np.ndarray:
        """Which code points are letters, digits or underscores."""
        distinct, at = np.unique(codes[codes >= 128], return_inverse=True)
        marks = np.array([chr(c).isalnum() or c == ord("_") for c in range(128)])[np.minimum(codes, 127)]
        marks[codes >= 128] = np.array([unicodedata.category(chr(c))[0] in "LN" for c in distinct], bool)[at]
        return marks

    def places(codes: np.ndarray, word: np.ndarray, starts: dict[int, np.ndarray], term: list[int]) -> np.ndarray:
        """Where the term occurs as a whole word, without overlaps."""
        found = starts.get(term[0], np.zeros(0, int))
        for k, c in enumerate(term[1:], 1):
            found = found[codes[found + k] == c]
        found = found[~word[found + len(term)]]
        if (np.diff(found) < len(term)).any():
            apart, free = [], 0
            for at in found.tolist():
                if at >= free:
                    apart.append(at)
                    free = at + len(term)
            found = np.array(apart)
        return found

    @F.arrow_udf("array<string>")
    def rank(texts: pa.Array) -> pa.Array:
        rows, longest = texts.to_pylist(), max((len(t) for _, t in terms), default=0)
        codes = np.frombuffer(("\0" + "\0".join(rows) + "\0" * (longest + 1)).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(r) + 1 for r in rows])
        word = word_marks(codes)
        at = np.flatnonzero(~word[:-1]) + 1
        at = at[np.isin(codes[at], [t[0] for _, t in terms])] if terms else at[:0]
        order = np.argsort(codes[at], kind="stable")
        firsts, cuts = np.unique(codes[at][order], return_index=True)
        starts = dict(zip(firsts.tolist(), np.split(at[order], cuts[1:])))
        hits = [np.searchsorted(ends, places(codes, word, starts, t), "left") * len(names) + k for k, t in terms]
        pairs, scores = np.unique(np.concatenate([np.zeros(0, int), *hits]).astype(int), return_counts=True)
        row, rule = np.divmod(pairs, max(len(names), 1))
        best = np.lexsort((rule, -scores, row))
        row, rule = row[best], rule[best]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < max_tags
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(rows)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names, pa.string()).take(pa.array(rule[kept])))

    return rank(text)


def infer_tags(df: DataFrame, rules: DataFrame, max_tags: int = 5, text: Column | None = None) -> DataFrame:
    """Adds ``tag_list`` (array) and ``tags`` (names joined by ',')."""
    ranked = tag_ranking(text if text is not None else event_text(), load_keyword_rules(rules, "tag"), max_tags)
    return df.withColumn("tag_list", ranked).withColumn("tags", F.array_join("tag_list", ","))


def normalize_tags(df: DataFrame, rules: DataFrame, category: str = "category") -> DataFrame:
    """Keeps category entries that name a known tag, in order, with display names."""
    names = sorted({r.name for r in load_keyword_rules(rules, "tag")})
    vocab = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    cleaned = F.transform(F.col(category),
                          lambda e: F.regexp_replace(trim_ws(F.lower(e)), r"[^a-z0-9]+", "_"))
    kept = F.filter(cleaned, lambda e: F.array_contains(vocab, e))
    display = F.transform(kept, lambda e: _title_words(F.replace(e, F.lit("_"), F.lit(" "))))
    return (df.withColumn("tag_list", F.coalesce(kept, F.array().cast("array<string>")))
            .withColumn("tags", F.coalesce(F.array_join(kept, ","), F.lit("")))
            .withColumn("display_names", F.coalesce(F.array_join(display, ","), F.lit(""))))


def _title_words(c: Column) -> Column:
    """Capitalize the first letter of each space-separated word, lowercase the rest."""
    words = F.split(c, " ")
    return F.array_join(F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)),
                                                              F.lower(F.substring(w, 2, 1 << 30)))), " ")


# ----------------------------------------------------------------------------
# Images
# ----------------------------------------------------------------------------

def image_choice(text: Column, image_rules: list[KeywordRule], min_score: int = 3) -> tuple[Column, Column]:
    """(image, best score) by weighted substring keywords; lowest rule order wins ties."""
    if not image_rules:
        return F.lit(None).cast("string"), F.lit(0)
    scored = []
    for rule in image_rules:
        score = sum((F.when(text.contains(t), F.lit(w)).otherwise(F.lit(0)) for t, w in rule.terms),
                    F.lit(0))
        scored.append(F.struct((-score).alias("neg"), F.lit(rule.ordinal).alias("ordinal"),
                               F.lit(rule.name).alias("name")))
    best = F.array_min(F.array(*scored))
    best_score = -best["neg"]
    image = F.when((best_score > 0) & (best_score >= min_score), best["name"])
    return image, best_score.cast("int")


def assign_images(df: DataFrame, rules: DataFrame, min_score: int = 3, text: Column | None = None) -> DataFrame:
    """Adds ``image`` and ``image_score``."""
    txt = text if text is not None else event_text()
    image, score = image_choice(F.col("_img_text"), load_keyword_rules(rules, "image"), min_score)
    return (df.withColumn("_img_text", txt).withColumn("image", image)
            .withColumn("image_score", score).drop("_img_text"))


# ----------------------------------------------------------------------------
# Exclusion rules
# ----------------------------------------------------------------------------

@dataclass(frozen=True)
class ExclusionRule:
    """Exclude when any performer word matches and (any venue word, or a city and a state word)."""

    performers: tuple[str, ...] = ("live band",)
    venues: tuple[str, ...] = ("rusty anchor",)
    cities: tuple[str, ...] = ("oyster ridge",)
    states: tuple[str, ...] = ("fl",)
    reason: str = "excluded_performer_venue"


def _any_word(text: Column, words: tuple[str, ...]) -> Column:
    if not words:
        return F.lit(False)
    return text.rlike("(?U)(?:" + "|".join(whole_word(w) for w in words) + ")")


def exclusion_cols(rules: tuple[ExclusionRule, ...] = (ExclusionRule(),)) -> tuple[Column, Column]:
    text = F.lower(F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")),
                               F.coalesce(F.col("location"), F.lit("")),
                               F.coalesce(F.col("description"), F.lit(""))))
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        hit = _any_word(text, rule.performers) & (
            _any_word(text, rule.venues) | (_any_word(text, rule.cities) & _any_word(text, rule.states)))
        reason = F.when(hit, F.lit(rule.reason)).otherwise(reason)
    return reason.isNotNull(), reason


def apply_exclusion_rules(df: DataFrame, rules: tuple[ExclusionRule, ...] = (ExclusionRule(),)) -> DataFrame:
    """Adds ``should_filter`` and ``filter_reason`` (first matching rule)."""
    flag, reason = exclusion_cols(rules)
    return df.withColumn("filter_reason", reason).withColumn("should_filter", flag)


def split_excluded(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) after ``apply_exclusion_rules``."""
    return df.filter(~F.col("should_filter")), df.filter(F.col("should_filter"))


# ----------------------------------------------------------------------------
# Venues
# ----------------------------------------------------------------------------

def normalize_place(c: str | Column) -> Column:
    """Lowercase, keep letters, digits, '_', white space and hyphens, collapse, trim."""
    x = F.regexp_replace(F.lower(col_of(c)), r"(?U)[^\p{L}\p{N}_\s\-]", "")
    return collapse_ws(x)


@dataclass(frozen=True)
class VenueName:
    ordinal: int
    venue_id: str
    canonical_name: str
    norm: str


def venue_names(venues: DataFrame) -> DataFrame:
    """One row per registered venue and normalized canonical name or alias (``norm``)."""
    return (venues.select("ordinal", "venue_id", "canonical_name",
                          F.explode(F.concat(F.array("canonical_name"),
                                             F.coalesce("aliases", F.array().cast("array<string>"))))
                          .alias("name"))
            .select("ordinal", "venue_id", "canonical_name", normalize_place("name").alias("norm"))
            .filter(F.length("norm") > 0).dropDuplicates())


def load_venue_names(venues: DataFrame) -> list[VenueName]:
    """Normalized canonical names and aliases of the registry, in registry order."""
    rows = collect_bounded(venue_names(venues), MAX_VENUE_NAMES, "venue names")
    return sorted((VenueName(int(r["ordinal"]), r["venue_id"], r["canonical_name"], r["norm"]) for r in rows),
                  key=lambda v: (v.ordinal, v.norm))


def venue_match(norm: Column, names: list[VenueName]) -> Column:
    """Struct (venue_id, canonical_name) of the venue matching a normalized location, or NULL.

    An exact normalized name or alias wins (highest ordinal on a clash);
    otherwise the lowest-ordinal venue whose name contains, or is contained in,
    the location.  Empty locations match nothing.
    """
    exact: dict[str, VenueName] = {}
    for v in names:
        if v.norm not in exact or v.ordinal > exact[v.norm].ordinal:
            exact[v.norm] = v
    st = "struct<venue_id:string,canonical_name:string>"
    null = F.lit(None).cast(st)
    if not names:
        return null
    keys = sorted(exact)
    exact_map = F.map_from_arrays(
        F.lit(keys), F.array(*[F.struct(F.lit(exact[k].venue_id).alias("venue_id"),
                                        F.lit(exact[k].canonical_name).alias("canonical_name"))
                               for k in keys]))
    ordered = F.array(*[F.struct(F.lit(v.norm).alias("norm"), F.lit(v.venue_id).alias("venue_id"),
                                 F.lit(v.canonical_name).alias("canonical_name")) for v in names])
    # The location reaches the lambda as an argument (zip_with), not as an outer column.
    hits = F.zip_with(ordered, F.array_repeat(norm, F.size(ordered)),
                      lambda v, loc: F.when(loc.contains(v["norm"]) | v["norm"].contains(loc), v))
    first = F.get(F.filter(hits, lambda v: v.isNotNull()), 0)
    contained = F.struct(first["venue_id"].alias("venue_id"), first["canonical_name"].alias("canonical_name"))
    return (F.when(F.length(norm) == 0, null)
            .otherwise(F.coalesce(F.element_at(exact_map, norm), F.when(first.isNotNull(), contained))))


def resolve_venues(df: DataFrame, venues: DataFrame, location: str = "location") -> DataFrame:
    """Adds ``venue_id`` and ``canonical_name`` of the matched venue (NULL when none).

    A projection for small registries, which streams can use; ``venues.match_venues``
    gives the same for registries of any size.
    """
    names = load_venue_names(venues)
    return (df.withColumn("_vnorm", F.coalesce(normalize_place(location), F.lit("")))
            .withColumn("_venue", venue_match(F.col("_vnorm"), names))
            .withColumn("venue_id", F.col("_venue.venue_id"))
            .withColumn("canonical_name", F.col("_venue.canonical_name")).drop("_venue", "_vnorm"))


def attach_venue_details(df: DataFrame, venues: DataFrame, additions: DataFrame | None = None) -> DataFrame:
    """Looks up name, city, state and address by ``venue_id``; the first registered row wins.

    ``additions`` are venues appended to the registry after its own rows.
    """
    reg = venues.select("venue_id", "ordinal", "canonical_name", "city", "state", "address")
    if additions is not None:
        offset = reg.agg(F.coalesce(F.max("ordinal"), F.lit(0)).alias("m"))
        add = (additions.crossJoin(F.broadcast(offset))
               .select("venue_id", (F.col("ordinal") + F.col("m")).alias("ordinal"),
                       "canonical_name", "city", "state", "address"))
        reg = reg.unionByName(add)
    first = (reg.groupBy("venue_id")
             .agg(F.min_by(F.struct("canonical_name", "city", "state", "address"), F.col("ordinal")).alias("d"))
             .select("venue_id", F.col("d.canonical_name").alias("venue_name"), F.col("d.city").alias("city"),
                     F.col("d.state").alias("state"), F.col("d.address").alias("address")))
    return df.join(first, "venue_id", "left")


# ----------------------------------------------------------------------------
# Weak labels
# ----------------------------------------------------------------------------

def weak_label_col(negative: list[str], positive: list[str], title="title", description="description") -> Column:
    """0 when a negative term occurs (as a substring), else 1 for a positive term, else NULL."""
    text = F.lower(F.concat(F.coalesce(col_of(title), F.lit("")), F.lit(" "),
                            F.coalesce(col_of(description), F.lit(""))))

    def any_of(terms):
        return F.lit(False) if not terms else F.greatest(*[text.contains(t) for t in terms]) \
            if len(terms) > 1 else text.contains(terms[0])

    return (F.when(any_of(negative), F.lit(0)).when(any_of(positive), F.lit(1))
            .otherwise(F.lit(None).cast("int")))


def weak_label(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Adds ``weak_label`` from the 'weak_negative' and 'weak_positive' keyword packs."""
    return df.withColumn("weak_label", weak_label_col(keyword_terms(rules, "weak_negative"),
                                                      keyword_terms(rules, "weak_positive")))
