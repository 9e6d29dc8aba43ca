"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.words import words
from eventloom.operators.ordering import with_positions

ORDER_BUCKETS = 4096
# A table of sources up to this many rows is sent to every executor; a longer one is joined by a shuffle.
SMALL_PLAN = 20_000


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), share: float = 1.0, most: int = 3,
                seed: int = 17, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                preference: str | None = None) -> DataFrame:
    """Decides how many copies of each document a mix takes.

    The mix holds ``share`` of all words.  Sources, in code point order with null
    last, weigh ``weights`` in turn.  A source's target stops at ``most`` times
    its size, and the excess goes to the others by weight.

    Every document is taken ``floor(target / size of the source)`` times for
    certain.  The rest of the target is sampled: documents are ranked by the odds
    of a random number (fixed by ``seed`` and the id) over the odds of their
    inclusion, and taken in that order whenever they fit into what is missing; the
    document whose size is nearest to what is missing at the end fills up.  Within a
    source, inclusion is likely in proportion to the square root of a document's size,
    or to a ``preference`` column (null: 1).

    Returns the input row in the struct ``document``, ``size`` (words; null text:
    0), ``source_size``, ``target`` and ``copies``.  Rows that repeat an id and its
    preference are taken alike, and fit only together.
    """
    columns = [F.col(source).alias("source"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-1 << 63)).alias("id"), F.size(words(text)).cast("long").alias("size")]
    wish = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(None).cast("double")
    taste = F.coalesce("wish", F.sqrt("size"))
    narrow = docs.select(*columns, wish.alias("wish")).withColumn("taste", taste).drop("wish").checkpoint()
    plan = _targets(narrow, weights, share, most)
    key = ["source", "id", "taste"]
    together = narrow.groupBy(*key).agg(F.sum("size").alias("size"), F.count("*").alias("n")).checkpoint()
    ranked = together.join(_sent(plan), together["source"].eqNullSafe(plan["name"])).select(
        "name", "id", "size", _rank(F.col("id"), F.col("taste"), seed).alias("rank")).withColumn("bucket", _bucket(F.col("rank"))).checkpoint()
    plan = _fill_up(ranked, _stretches(ranked, plan)).checkpoint()

    rows = docs.select(F.struct(*docs.columns).alias("document"), *columns, wish.alias("wish")).withColumn("taste", taste)
    rows = rows.join(_sent(plan), F.col("source").eqNullSafe(F.col("name")))
    repeated = together.where("n > 1").select(*[F.col(k).alias(f"same_{k}") for k in key], F.col("size").alias("together"))
    if not repeated.isEmpty():
        rows = rows.join(_sent(repeated), reduce(and_, [F.col(k).eqNullSafe(F.col(f"same_{k}")) for k in key]), "left")
        fitted = F.coalesce("together", "size")
    else:
        fitted = F.col("size")
    rows = rows.withColumn("rank", _rank(F.col("id"), F.col("taste"), seed))
    chosen = _within(F.col("rank"), F.col("id"), fitted) | (F.struct("rank", "id") == F.col("extra"))
    return rows.select("document", "size", "source_size", "target",
                       (F.col("whole") + F.coalesce(chosen, F.lit(False)).cast("int")).alias("copies"))


def _sent(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= SMALL_PLAN else table


def _targets(narrow: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """One row per source: target words, certain copies and the words left to sample."""
    sizes = narrow.groupBy(F.col("source").alias("name")).agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("taste")).alias("tasted"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    limits = (with_positions(sizes, [F.col("name").asc_nulls_last()]).withColumn("weight", weight)
              .withColumn("limit", most * F.col("source_size")).checkpoint())
    target = F.least(F.lit(_level(limits, share)) * F.col("weight"), F.col("limit").cast("double"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    return (limits.withColumn("target", target).withColumn("whole", whole)
            .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("per_taste", F.col("left") / F.when(F.col("tasted") > 0, F.col("tasted")))
            .select("name", "source_size", "target", "whole", "left", "per_taste").checkpoint())


def _level(limits: DataFrame, share: float) -> float:
    """Words per weight of all sources that stay below their limit.

    Sources over their limit hand on the rest, which lifts the level for the
    others; each pass finds those that are over it then, until there are no more.
    """
    level, full = -1.0, -1
    while True:
        over = F.col("limit") < F.lit(level) * F.col("weight")
        found = limits.agg(F.count_if(over).alias("full"), F.sum("source_size").alias("words"), F.sum(F.when(over, F.col("limit"))).alias("given"),
                           F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if found["full"] == full or found["words"] is None:
            return level
        full = found["full"]
        level = (share * found["words"] - (found["given"] or 0)) / found["weight"] if found["weight"] else float("inf")


def _rank(doc_id: Column, taste: Column, seed: int) -> Column:
    """Random odds over inclusion odds."""
    chance = (F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    inclusion = F.least(F.greatest(F.coalesce(F.col("per_taste") * taste, F.lit(0.0)), F.lit(1e-9)), F.lit(1 - 1e-9))
    return chance / (1 - chance) / (inclusion / (1 - inclusion))


def _bucket(rank: Column) -> Column:
    """Buckets in the order of the ranks."""
    return F.floor(ORDER_BUCKETS * rank / (1 + rank)).cast("int")


def _within(rank: Column, doc_id: Column, size: Column) -> Column:
    """Whether a document lies in a stretch of the order and fits there."""
    place = F.struct(rank.alias("rank"), doc_id.alias("id"))
    return F.exists("stretches", lambda s: (place > s["after"]) & (s["until"].isNull() | (place < s["until"])) & (size <= s["missing"]))


def _stretches(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the stretches of the order that are taken, and the words missing after them.

    A stretch ends before the first document that no longer fits.  The next one
    begins behind it and passes over documents longer than the missing words.
    """
    start = F.struct(F.lit(-1.0).alias("rank"), F.lit(-1 << 63).alias("id"))
    begun = plan.select(F.col("name").alias("cut"), F.col("left").alias("missing"), start.alias("after")).checkpoint()
    place = F.struct("rank", "id")
    running = Window.partitionBy("cut").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    found = []
    while not found or not begun.isEmpty():
        rest = ranked.join(_sent(begun), F.col("name").eqNullSafe(F.col("cut"))).where((place > F.col("after")) & (F.col("size") <= F.col("missing")))
        over = F.col("reached") > F.col("missing")
        edges = (rest.groupBy("cut", "bucket", "missing").agg(F.sum("size").alias("words")).withColumn("reached", F.sum("words").over(running))
                 .groupBy(F.col("cut").alias("edged")).agg(
                     F.min(F.when(over, F.col("bucket"))).alias("edge"), F.sum("words").alias("all"),
                     F.min(F.when(over, F.col("reached") - F.col("words"))).alias("before")).checkpoint())
        inside = F.sum("size").over(Window.partitionBy("cut").orderBy("rank", "id"))
        ends = (rest.join(_sent(edges), F.col("cut").eqNullSafe(F.col("edged")) & (F.col("bucket") == F.col("edge")))
                .withColumn("reached", F.col("before") + inside).groupBy(F.col("cut").alias("ended"))
                .agg(F.min(F.when(over, place)).alias("until"), F.coalesce(F.max(F.when(~over, F.col("reached"))), F.min("before")).alias("taken")))
        stretch = (begun.join(edges, F.col("cut").eqNullSafe(F.col("edged")), "left").join(ends, F.col("cut").eqNullSafe(F.col("ended")), "left")
                   .select("cut", "missing", "after", "until", (F.col("missing") - F.coalesce("taken", "all", F.lit(0))).alias("rest")).checkpoint())
        found.append(stretch)
        begun = stretch.where("until is not null").select("cut", F.col("rest").alias("missing"), F.col("until").alias("after"))
    taken = reduce(DataFrame.unionByName, found).groupBy("cut").agg(
        F.collect_list(F.struct("missing", "after", "until")).alias("stretches"), F.min("rest").alias("missing"))
    return plan.join(taken, F.col("name").eqNullSafe(F.col("cut")), "left").drop("cut")


def _fill_up(ranked: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the document that brings each source nearest to its target."""
    cuts = plan.select(F.col("name").alias("cut"), "stretches", "missing").checkpoint()
    rest = ranked.join(_sent(cuts), F.col("name").eqNullSafe(F.col("cut")))
    gap = F.abs(F.col("missing") - F.col("size"))
    extra = (rest.where((gap < F.col("missing")) & ~_within(F.col("rank"), F.col("id"), F.col("size")))
             .groupBy(F.col("name").alias("filled")).agg(F.min_by(F.struct("rank", "id"), F.struct(gap, "rank", "id")).alias("extra")))
    return plan.join(extra, F.col("name").eqNullSafe(F.col("filled")), "left").drop("filled")


def source_mix(spark, root: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(docs).select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
