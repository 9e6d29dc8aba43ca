"""Classifier features: cleaned text, clock and venue-kind flags, TF-IDF and scaling.

A saved model's vocabulary is a bounded artifact, so TF-IDF against it is a
projection: the vocabulary travels with an Arrow function that looks up, counts and
weighs the terms of a batch of rows at once.  No shuffle.  Fitting a vocabulary counts
the terms of each batch of documents and adds the counts up by term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.text import spaced_words, strip_boilerplate, tokens, unigrams_and_bigrams, whole_word
from eventloom.functions.times import SITE_ZONE, with_time

NUMERIC_FEATURES = ("hour", "is_weekend", "venue_library", "venue_park", "venue_church", "venue_museum")

# A saved vocabulary larger than this is refused: it would no longer fit in the plan.
MAX_VOCABULARY = 200_000


def _flag(c: Column) -> Column:
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


def build_features(df: DataFrame, title: str = "title", description: str = "description",
                   start: str = "start", location: str = "location", zone: str = SITE_ZONE,
                   keep_parts: bool = False) -> DataFrame:
    """Adds ``text``, ``hour``, ``is_weekend`` and the four venue-kind flags.

    ``hour`` and ``is_weekend`` are read from the start's UTC wall clock
    (naive starts are site-local time); -1 and 0 when the start is unknown.
    """
    df = with_time(df, start, "_st", zone, utc=True)
    df = df.withColumn("_loc", F.lower(F.coalesce(F.col(location), F.lit(""))))
    df = (df.withColumn("text", strip_boilerplate(title, description))
          .withColumn("hour", F.coalesce(F.hour("_st_utcwall"), F.lit(-1)))
          .withColumn("is_weekend", F.coalesce(_flag(F.weekday("_st_utcwall") >= 5), F.lit(0)))
          .withColumn("venue_library", _flag(F.col("_loc").rlike(whole_word("library"))))
          .withColumn("venue_park", _flag(F.col("_loc").rlike(whole_word("park"))))
          .withColumn("venue_church", _flag(F.col("_loc").rlike(whole_word("church"))))
          .withColumn("venue_museum", _flag(F.col("_loc").rlike(whole_word("museum"))
                                            | F.col("_loc").contains("gallery"))))
    drop = ["_loc"] + ([] if keep_parts else ["_st_wall", "_st_off", "_st_local", "_st_utcwall"])
    return df.drop(*drop)


def with_terms(df: DataFrame, text: str | Column, out: str = "terms") -> DataFrame:
    """Adds ``out``: unigrams and bigrams of a text, after lowercasing and accent folding.

    Tokens are materialized as their own column first, so the regular
    expression runs once per row however often the bigram step reads them.
    """
    return (df.withColumn(f"_{out}_tok", tokens(text))
            .withColumn(out, unigrams_and_bigrams(F.col(f"_{out}_tok"))).drop(f"_{out}_tok"))


# Bytes of word characters in the texts of ``spaced_words``.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() or b == ord("_") for b in range(256)])


def term_splitter() -> Callable[[pa.Array], tuple[pa.Array, np.ndarray]]:
    """A function from a batch of ``spaced_words`` texts to all their unigrams and bigrams and the place in the batch of each one's text."""

    def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        data = np.frombuffer(b"".join(pc.cast(texts, pa.binary()).to_pylist()), np.uint8)
        inside = WORD_BYTES[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        # A character beyond ASCII has several bytes, of which the first alone isn't a continuation.
        later = np.flatnonzero((data & 0xC0) == 0x80)
        kept = ends - starts - np.searchsorted(later, ends) + np.searchsorted(later, starts) >= 2
        offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[inside])).filter(pa.array(kept))
        row = np.searchsorted(np.cumsum(lengths), starts[kept], "right")
        near = row[:-1] == row[1:]
        pairs = pc.binary_join_element_wise(words[:-1], words[1:], " ").filter(pa.array(near))
        return pa.concat_arrays([words, pairs]), np.concatenate([row, row[:-1][near]])

    return split_terms


def fit_vocabulary(docs: DataFrame, text: str = "text", min_df: int = 2, max_df: float = 0.9) -> DataFrame:
    """Terms with document frequency in [min_df, max_df * N] and idf = ln((1+N)/(1+df)) + 1.

    As for ``vocabulary_of_words``, on texts that aren't prepared yet.
    """
    return vocabulary_of_words(docs.select(spaced_words(text).alias("words")), "words", min_df, max_df)


def vocabulary_of_words(docs: DataFrame, words: str, min_df: int = 2, max_df: float = 0.9) -> DataFrame:
    """The vocabulary of ``spaced_words`` texts: ``term``, ``df`` and ``idf``.

    Each document contributes each of its distinct terms once.  They are counted
    in whole batches of documents, so only a batch's distinct terms are shuffled;
    N is a one-row aggregate joined by broadcast.
    """
    split_terms = term_splitter()

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, row = split_terms(batch.column(0))
            terms = terms.dictionary_encode()
            size = len(terms.dictionary)
            once = np.unique(row * size + terms.indices.to_numpy())
            counts = np.bincount(once % max(size, 1), minlength=size)
            yield pa.RecordBatch.from_arrays([terms.dictionary, pa.array(counts, pa.int64())], ["term", "df"])

    n_docs = docs.select(F.count(F.lit(1)).alias("n_docs"))
    dfs = docs.select(words).mapInArrow(count_documents, "term string, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return (dfs.crossJoin(F.broadcast(n_docs))
            .filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df) * F.col("n_docs")))
            .select("term", "df",
                    (F.log((1 + F.col("n_docs")) / (1 + F.col("df"))) + 1).alias("idf")))


def term_counter(vocab_terms: list[str]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function from a batch of ``spaced_words`` texts to their known terms: place of the text in the batch, place in the vocabulary, and count.

    A batch of rows is looked up at once, so the time follows the tokens of the rows
    and not the size of the vocabulary.
    """
    split_terms, size = term_splitter(), max(len(vocab_terms), 1)

    def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms, row = split_terms(texts)
        found = pc.fill_null(pc.index_in(terms, value_set=pa.array(vocab_terms, pa.string())), -1).to_numpy(zero_copy_only=False)
        places, counts = np.unique(row[found >= 0] * size + found[found >= 0], return_counts=True)
        return *np.divmod(places, size), counts

    return count_terms


def known_terms(vocab_terms: list[str], idfs: list[float], coefs: list[float]) -> Callable[[Column], Column]:
    """A column function from ``spaced_words`` of a text to its known terms, each with its idf, coefficient and count."""
    count_terms = term_counter(vocab_terms)

    @F.arrow_udf("array<struct<term: string, idf: double, coef: double, n: long>>")
    def find(texts: pa.Array) -> pa.Array:
        row, ids, counts = count_terms(texts)
        ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(texts)))]), pa.int32())
        parts = [pa.array(part, kind).take(pa.array(ids)) for part, kind in ((vocab_terms, pa.string()), (idfs, pa.float64()), (coefs, pa.float64()))]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([*parts, pa.array(counts, pa.int64())], ["term", "idf", "coef", "n"]))

    return find


def term_weigher(vocab_terms: list[str], idfs: list[float]) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """As ``term_counter``, with L2-normalized ``(1 + ln tf) * idf`` in place of counts."""
    count_terms, idf = term_counter(vocab_terms), np.asarray(idfs, dtype=float)

    def weigh_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, ids, counts = count_terms(texts)
        raw = (1.0 + np.log(counts)) * idf[ids]
        return row, ids, raw / np.sqrt(np.bincount(row, raw * raw, len(texts)))[row]

    return weigh_terms


def term_weights(vocab_terms: list[str], idfs: list[float], coefs: list[float]) -> Callable[[Column], Column]:
    """A column function from ``spaced_words`` of a text to ``(ids, weights, dot)`` of its known unigrams and bigrams."""
    weigh_terms, coef = term_weigher(vocab_terms, idfs), np.asarray(coefs, dtype=float)

    @F.arrow_udf("struct<ids: array<int>, weights: array<double>, dot: double>")
    def weigh(texts: pa.Array) -> pa.Array:
        n = len(texts)
        row, ids, weights = weigh_terms(texts)
        ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n))]), pa.int32())
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(weights, pa.float64())),
             pa.array(np.bincount(row, weights * coef[ids], n), pa.float64())], ["ids", "weights", "dot"])

    return weigh


def term_vectors(vocab_terms: list[str], idfs: list[float]) -> Callable[..., Column]:
    """A column function from ``spaced_words`` of a text and any numbers to one sparse vector: the weights of all terms, then the numbers."""
    weigh_terms, n_terms = term_weigher(vocab_terms, idfs), len(vocab_terms)

    @F.arrow_udf(VectorUDT())
    def to_vector(texts: pa.Array, *numbers: pa.Array) -> pa.Array:
        n = len(texts)
        row, ids, weights = weigh_terms(texts)
        table = np.stack([c.to_numpy(zero_copy_only=False) for c in numbers], axis=1)
        at, k = np.nonzero(table)
        order = np.argsort(np.concatenate([row, at]), kind="stable")
        ids, values = np.concatenate([ids, n_terms + k])[order], np.concatenate([weights, table[at, k]])[order]
        ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row, minlength=n) + np.bincount(at, minlength=n))]), pa.int32())
        # The stored form of a vector; type 0 is a sparse one.
        return pa.StructArray.from_arrays(
            [pa.array(np.zeros(n), pa.int8()), pa.array(np.full(n, n_terms + len(numbers)), pa.int32()),
             pa.ListArray.from_arrays(ends, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(values, pa.float64()))],
            ["type", "size", "indices", "values"])

    return to_vector


def with_tfidf(df: DataFrame, text: str | Column, vocab_terms: list[str], idfs: list[float],
               coefs: list[float], prefix: str = "tfidf") -> DataFrame:
    """Adds ``{prefix}_ids`` (vocabulary positions of the text's distinct known terms, ascending),
    ``{prefix}_weights`` (L2-normalized ``(1 + ln tf) * idf``) and ``{prefix}_dot`` (weights
    times coefficients; 0 with no term).
    """
    if len(vocab_terms) > MAX_VOCABULARY:
        raise ValueError(f"vocabulary of {len(vocab_terms)} terms exceeds {MAX_VOCABULARY}")
    found = f"_{prefix}_found"
    df = df.withColumn(found, term_weights(vocab_terms, idfs, coefs)(spaced_words(text)))
    return df.withColumns({f"{prefix}_{part}": F.col(found)[part] for part in ("ids", "weights", "dot")}).drop(found)


def scale_features(features: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """Population standard deviation of each numeric feature; scale is it, or 1 when 0.

    One global aggregate (partial per task, one small final merge).
    """
    agg = features.agg(*[F.stddev_pop(F.col(c).cast("double")).alias(c) for c in cols])
    stack = F.expr("stack({n}, {args}) as (feature, stddev_pop)".format(
        n=len(cols), args=", ".join(f"'{c}', `{c}`" for c in cols)))
    return (agg.select(stack)
            .withColumn("scale", F.when(F.coalesce(F.col("stddev_pop"), F.lit(0.0)) == 0, F.lit(1.0))
                        .otherwise(F.col("stddev_pop"))))
