"""Topic tags of events by joining their words with the terms of a rule table of any size.

Every place where a word can start is looked up by its first word, so the work
follows the matches and not the number of rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import WB_LEFT, WORD
from eventloom.operators.enrich import MAX_RULE_ROWS, event_text, infer_tags
from eventloom.sources.tables import deal

# The first word of a text, or its first character if that belongs to no word.
HEAD = rf"(?s)^(?:{WORD}+|.)"


def tag_terms(rules: DataFrame) -> DataFrame:
    """One row per term of each tag rule: ``ordinal``, ``name``, ``place`` in the rule, ``term``, its ``head`` and ``starts``."""
    tags = rules.where("rule_set = 'tag'").select("ordinal", "name", "terms").distinct()
    terms = tags.select("ordinal", "name", F.posexplode(F.col("terms.term")).alias("place", "term")).where(F.length("term") > 0)
    # Places inside the term where a word could start; a later match must leave out as many.
    return terms.select("*", F.regexp_extract("term", HEAD, 0).alias("head"), F.regexp_count("term", F.lit(rf"(?s){WB_LEFT}.")).alias("starts"))


def match_tags(events: DataFrame, rules: DataFrame, max_tags: int = 5, key: str = "row_id") -> DataFrame:
    """``(key, tag_list)`` for events with a tag: the ``max_tags`` names of highest score, ties in rule order.

    A score is the number of whole-word occurrences of the tag's terms in title,
    description, location and category; those of one term don't overlap.
    """
    terms = tag_terms(rules)
    longest = terms.agg(F.max(F.length("term"))).first()[0] or 0
    texts = deal(events.select(key, "title", "description", "location", "category"), key).select(key, event_text().alias("text"))
    # What follows each start, one character longer than any term, so that its end shows.
    following = F.regexp_extract_all("text", F.lit(rf"(?s){WB_LEFT}(?=(.{{1,{longest + 1}}}))"), F.lit(1))
    words = texts.select(key, F.posexplode_outer(following).alias("at", "following")).withColumn("head", F.regexp_extract("following", HEAD, 0))
    ends = ~F.substring(F.col("following"), F.length("term") + 1, F.lit(1)).rlike(WORD)
    found = words.join(terms, "head").where(F.startswith("following", "term") & ends)
    apart = lambda places: F.aggregate(
        places, F.struct(F.lit(0).alias("free"), F.lit(0).alias("n")),
        lambda a, p: F.when(p["at"] >= a["free"], F.struct((p["at"] + p["starts"]).alias("free"), (a["n"] + 1).alias("n"))).otherwise(a),
        lambda a: a["n"])
    counted = found.groupBy(key, "ordinal", "name", "place").agg(apart(F.array_sort(F.collect_list(F.struct("at", "starts")))).alias("n"))
    scores = counted.groupBy(key, "ordinal", "name").agg((-F.sum("n")).alias("score"))
    ranked = F.slice(F.array_sort(F.collect_list(F.struct("score", "ordinal", "name"))), 1, max_tags)
    return scores.groupBy(key).agg(ranked.alias("ranked")).select(key, F.col("ranked.name").alias("tag_list"))


def with_tags(events: DataFrame, rules: DataFrame, max_tags: int = 5, key: str = "row_id") -> DataFrame:
    """Adds ``tags``, the names of ``match_tags`` joined by commas; empty when there are none.

    A rule table that fits in the plan travels to the events, so no words are shuffled.
    """
    tags = rules.where("rule_set = 'tag'").select("ordinal", "name", "terms").distinct()
    if tags.limit(MAX_RULE_ROWS + 1).count() <= MAX_RULE_ROWS:
        return infer_tags(events, rules, max_tags).drop("tag_list")
    found = match_tags(events, rules, max_tags, key).select(key, F.array_join("tag_list", ",").alias("tags"))
    return events.join(found, key, "left").withColumn("tags", F.coalesce("tags", F.lit("")))
