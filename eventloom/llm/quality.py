"""Line-first cleaning: bad lines go, and documents that lose too much text go with them."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.llm.words import bind, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LOST_PERCENT = 50

# Prose ends its lines with one of these marks, perhaps followed by closing quotes or brackets.
LINE_END = r"[.!?:;,…。！？।॥۔؟؛،።։][\"'”’»)\]]*$"
# A long line without a closing mark that goes on in lower case is wrapped, and both are judged as one.
LINE_BREAK = r"\n(?!(?<=[^\n]{30}[\p{L}\p{M}\p{N},-]\n)\p{Ll})"
THREE_WORDS = r"\S\s+\S+\s+\S"
# A symbol or a doubled mark at the end of a word.  Prose has less than one in thirty characters, about six words.
LOOSE_MARK = r"[#*$%&<>!?](?<=[#*$%&<>]|[!?]{2})(?=\s|$)"
CHARACTERS_PER_MARK = 30
# Menus, breadcrumbs and link lists: separators between entries, or a line that is one entry.
SEPARATORS = "[|›»→].*[|›»→]"
# Guillemets also quote.  They separate where none answers them, they touch words on both sides or on neither, and little stands between.
QUOTED = "«[^«»]*»|»[^«»]*«|‹[^‹›]*›|›[^‹›]*‹"
_BETWEEN = r"(?:[|→]|(?<!\S)[›»](?!\S)|(?<=[\p{L}\p{N}])[›»](?=[\p{L}\p{N}]))"
ENTRIES = rf"[|→].*[|→]|{_BETWEEN}[^.!?]{{0,60}}{_BETWEEN}"
MENU_ENTRIES = ("home", "menu", "search", "log in", "login", "sign in", "sign up", "next", "previous", "read more",
                "back to top", "skip to content", "share", "contact", "contact us")
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "accept cookies", "uses cookies",
               "enable javascript", "lorem ipsum", "subscribe to our newsletter", "licensed under")
# A longer line may be prose that mentions such a phrase.
SHORT_LINE = 200


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Removes failing lines from each text and judges the document by what is left.

    A line fails when three words or more lack a closing mark or every sixth
    word or so ends in loose symbols (punctuation), when it is a menu or link
    list (navigation), or when it is short and holds a legal or site phrase or
    half of it are sentences with such phrases (boilerplate).  Wrapped lines are
    judged together.

    Returns the whole input row in the struct ``document``, ``cleaned`` (the
    remaining lines), ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (words inside eight-word windows that the
    text holds twice), ``base_failed`` (too short or too repetitive) and
    ``kept``: not ``base_failed``, and at most half of the characters lost.  A
    null text counts as empty and fails.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(content, "\n")
    spoken = F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))
    measures = bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    judged = docs.select(
        F.struct(*docs.columns).alias("document"),
        # A generator keeps filters on the verdict from computing it a second time.
        F.inline(F.array(F.struct(
            measures.alias("words"),
            (F.size(F.split(content, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
            bind(spoken, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(F.split(content, LINE_BREAK), lambda line: ~_fails(line)), "\n").alias("cleaned"),
            F.length(content).alias("length")))))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    enough = 100 * F.length("cleaned") >= (100 - MAX_LOST_PERCENT) * F.col("length")
    return (judged.select("document", "cleaned", "words.*", "n_symbols", "n_dup_lines", "length")
            .withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & enough).drop("length"))


def _fails(line: Column) -> Column:
    open_end = ~F.right(F.rtrim(line), F.lit(4)).rlike(LINE_END) & line.rlike(THREE_WORDS)
    loose = F.regexp_count(line, F.lit(LOOSE_MARK)) * CHARACTERS_PER_MARK
    phrase = lambda low: reduce(or_, [F.contains(low, F.lit(x)) for x in BOILERPLATE])
    legal = lambda low: F.length(F.array_join(F.filter(F.split(low, r"(?<=[.!?])\s+"), phrase), " "))
    known = lambda low: F.trim(low).isin(*MENU_ENTRIES) | (
        phrase(low) & ((F.length(low) <= SHORT_LINE) | (2 * legal(low) >= F.length(low))))
    menu = line.rlike(SEPARATORS) & F.regexp_replace(line, QUOTED, "").rlike(ENTRIES)
    return open_end | ((loose > 0) & (loose >= F.length(line))) | menu | bind(F.lower(line), known)


def _repeated_words(w: Column) -> Column:
    """Number of words inside windows of ``WINDOW`` words that occur at least twice."""
    hashes = F.transform(w, lambda x: F.xxhash64(x))
    windows = bind(hashes, lambda h: F.transform(
        F.when(F.size(h) >= WINDOW, F.sequence(F.lit(1), F.size(h) - (WINDOW - 1))).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    placed = lambda x: F.array_sort(F.transform(x, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = lambda s: F.filter(s, lambda e, k: (e["h"] == F.get(s, k - 1)["h"]) | (e["h"] == F.get(s, k + 1)["h"]))
    starts = lambda x: F.array_sort(F.transform(bind(placed(x), twice), lambda e: e["i"]))
    covered = lambda x: F.aggregate(
        starts(x), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"])
    return bind(windows, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), F.lit(0).cast("long")).otherwise(covered(x)))


def line_quality(spark, root: str) -> DataFrame:
    """Measures and verdict of line-first cleaning for every document."""
    return clean_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
