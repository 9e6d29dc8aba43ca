"""Tells the language of texts with a bidirectional gated recurrent network over their bytes.

The network reads windows of a text from both ends and gives every byte a
probability for each language; a text's probabilities are the means over all its
bytes.  It is trained in NumPy by backpropagation through time, on a sample of
labelled texts.

Each unit has one gate, which says how much of a new state replaces the old one.
``x / (1 + |x|)`` stands in for the usual sigmoid and hyperbolic tangent, which
would take most of the time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm import textbytes as tb

# Bytes of a window, and windows that are read side by side.
WINDOW = 64
TILE = 2048
# Stands for the bytes behind the end of a text.
PAD = 256
UNKNOWN = "und"
PARTS = 256


def _squash(x: np.ndarray) -> np.ndarray:
    size = np.abs(x)
    size += 1
    return np.divide(x, size, out=size)


def _slope(y: np.ndarray) -> np.ndarray:
    """The derivative of ``_squash`` where it gives ``y``."""
    return (1 - np.abs(y)) ** 2


def _both_ways(codes: np.ndarray) -> np.ndarray:
    """Windows ``(window, byte)`` as ``(step, direction, window)``; the second direction begins at the end."""
    return np.stack([codes.T, codes.T[::-1]], axis=1)


@dataclass
class ByteNetwork:
    """Weights of both directions (second axis of ``bytes`` and ``carry``, first of ``out``).

    ``bytes`` and ``carry`` hold two parts: the update gate and the new state.
    """

    languages: list[str]
    bytes: np.ndarray
    carry: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def begin(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> ByteNetwork:
        weights = lambda *shape: rng.normal(0, hidden ** -0.5, shape).astype(np.float32)
        new = cls(languages, weights(2, 2, PAD + 1, hidden), weights(2, 2, hidden, hidden), weights(2, hidden, len(languages)), np.zeros(len(languages), np.float32))
        # Behind the end of a text the update gate is shut, so the state stays as it is.
        new.bytes[:, :, PAD] = 0
        new.bytes[0, :, PAD] = -1e9
        return new

    def read(self, codes: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """States ``(byte, window, unit)`` of both directions."""
        steps, hidden = _both_ways(codes), self.carry.shape[-1]
        table, part = self.bytes.reshape(-1, hidden), np.arange(4).reshape(2, 2, 1) * (PAD + 1)
        states = np.zeros((len(steps) + 1, 2, len(codes), hidden), np.float32)
        for t, step in enumerate(steps):
            state = states[t]
            update, new = _squash(table.take(part + step, axis=0) + state @ self.carry)
            update += 1
            update *= 0.5
            np.add(state, update * (new - state), out=states[t + 1])
            if trace is not None:
                trace.append((state, update, new))
        return states[1:, 0], states[:0:-1, 1]

    def probabilities(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """``(byte, window, language)``."""
        scores = ahead @ self.out[0]
        scores += back @ self.out[1]
        scores += self.bias
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        # A product with ones sums up each row faster than a sum over so few columns.
        scores /= scores @ np.ones((len(self.bias), len(self.bias)), np.float32)
        return scores

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy of all bytes with regard to the four weight arrays."""
        trace: list = []
        states = self.read(codes, trace)
        error = self.probabilities(*states)
        error[:, np.arange(len(codes)), language] -= 1
        error *= (codes.T != PAD)[:, :, None] / np.float32(max(1, (codes != PAD).sum()))
        d_out = np.stack([np.tensordot(way, error, ((0, 1), (0, 1))) for way in states])
        # Each direction gets its errors in the order in which it read.
        wanted = np.stack([error @ self.out[0].T, (error @ self.out[1].T)[::-1]], axis=1)
        d_carry, errors = np.zeros_like(self.carry), np.zeros((len(trace), 2, *trace[0][0].shape), np.float32)
        later = np.zeros_like(trace[0][0])
        for t in range(len(trace) - 1, -1, -1):
            state, update, new = trace[t]
            d_state = later + wanted[t]
            errors[t, 0] = 0.5 * d_state * (new - state) * _slope(2 * update - 1)
            errors[t, 1] = d_state * update * _slope(new)
            d_carry += state.swapaxes(1, 2) @ errors[t]
            later = d_state * (1 - update) + (errors[t] @ self.carry.swapaxes(2, 3)).sum(axis=0)
        d_bytes = np.zeros_like(self.bytes)
        for way, read in enumerate(_both_ways(codes).swapaxes(0, 1)):
            order = np.argsort(read, axis=None)
            edges = tb.stretches(read.ravel()[order])[:-1]
            for part in range(2):
                rows = errors[:, part, way].reshape(len(order), -1)
                d_bytes[part, way, read.ravel()[order][edges]] = np.add.reduceat(rows[order], edges)
        return [d_bytes, d_carry, d_out, error.sum(axis=(0, 1))]


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window begins and its text ends, and the number of windows of each text."""
    counts = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(counts)), counts)
    return tb.ranges(np.zeros(len(counts), np.int64), counts) * WINDOW + offsets[row], offsets[row + 1], counts


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of some windows, with padding behind the end of a text."""
    places = starts[:, None] + np.arange(WINDOW)
    return np.where(places < ends[:, None], data.take(places, mode="clip"), PAD).astype(np.int16)


def train(docs: DataFrame, hidden: int = 8, sample: int = 2048, pieces: int = 8, rounds: int = 120, seed: int = 5,
          doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> ByteNetwork:
    """Fits a network to labelled texts.

    At most ``sample`` texts are used, in equal numbers for each language as far
    as there are enough, and ``pieces`` windows at random places of each.  Rows
    without a text, a label or an id take no part.  Without any the network
    knows no language.
    """
    labelled = docs.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang")).where("id is not null and lang is not null")
    labelled = labelled.withColumn("order", F.xxhash64("id", F.lit(seed)))
    # A language may hold most rows, so a few times its share comes from random parts of it before they meet.
    for part, most in (([F.pmod("order", F.lit(PARTS))], 8 + 2 * sample // PARTS), ([], sample)):
        place = F.row_number().over(Window.partitionBy("lang", *part).orderBy("order", "id"))
        labelled = labelled.withColumn("place", place).where(F.col("place") <= most)
    chosen = labelled.orderBy("place", "order", "id", "lang").limit(sample).select("id")
    at = lambda i: (1 + F.pmod(F.xxhash64(F.col(doc_id), F.lit(i)), F.greatest(F.length(text) - WINDOW, F.lit(1)))).cast("int")
    taken = F.array(*[F.substring(F.col(text), at(i), F.lit(WINDOW)) for i in range(pieces)])
    rows = (docs.join(F.broadcast(chosen.distinct()), F.col(doc_id) == F.col("id"), "left_semi").where(F.col(text).isNotNull() & F.col(lang).isNotNull())
            .select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), taken.alias("taken")).orderBy("id", "lang", "taken").limit(sample).collect())
    found = [(r["lang"], piece.encode()[:WINDOW]) for r in rows for piece in r["taken"] if piece]
    languages = sorted({name for name, _ in found})
    rng = np.random.default_rng(seed)
    network = ByteNetwork.begin(languages, hidden, rng)
    if languages:
        texts = [piece for _, piece in found]
        starts, ends, _ = _windows(np.r_[0, np.cumsum([len(x) for x in texts])])
        codes = _codes(np.frombuffer(b"".join(texts), np.uint8), starts, ends)
        _fit(network, codes, np.array([languages.index(name) for name, _ in found]), rounds, rng)
    return network


def _fit(network: ByteNetwork, codes: np.ndarray, language: np.ndarray, rounds: int, rng: np.random.Generator, batch: int = 512, rate: float = 0.03) -> None:
    """Adam steps on batches that hold all languages equally often."""
    members = [np.flatnonzero(language == i) for i in range(len(network.languages))]
    weights = [network.bytes, network.carry, network.out, network.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        rows = np.array([rng.choice(members[i]) for i in rng.integers(0, len(members), batch)])
        speed = rate * (1 - (step - 1) / rounds)
        for w, g, m, s in zip(weights, network.gradients(codes[rows], language[rows]), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= speed * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def detect_languages(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Predicts the language of each whole text.

    Returns all columns but ``text`` in the struct ``document``, ``language`` and
    ``score``, its probability.  The language of a null text or one without a
    letter is ``und`` with a score of 0, as that of all texts if the network
    knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    readable = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("document"), readable.alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in tb.text_slices(batch):
                language, score = _labels(shared.value, data, offsets)
                yield pa.record_batch([batch["document"][first:last], language, score], ["document", "language", "score"])

    return rows.mapInArrow(run, f"document {rows.schema['document'].dataType.simpleString()}, language string, score double")


def _labels(network: ByteNetwork, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    starts, ends, counts = _windows(offsets)
    known = (counts > 0) & bool(network.languages)
    pooled = np.zeros((len(counts), max(1, len(network.languages))))
    if known.any():
        sums = []
        for at in range(0, len(starts), TILE):
            codes = _codes(data, starts[at:at + TILE], ends[at:at + TILE])
            found = network.probabilities(*network.read(codes))
            sums.append((found * (codes.T != PAD)[:, :, None]).sum(axis=0, dtype=np.float64))
        pooled[known] = np.add.reduceat(np.concatenate(sums), (np.cumsum(counts) - counts)[known]) / np.diff(offsets)[known][:, None]
    best = np.where(known, pooled.argmax(axis=1), len(network.languages))
    return pa.array([*network.languages, UNKNOWN]).take(pa.array(best)), pa.array(np.minimum(pooled.max(axis=1), 1.0))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all ids, which training leaves out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = train(docs.where(~held_out()))
    return detect_languages(docs.select("doc_id", "text"), network).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), F.col("language").alias("lang_pred"), "score")
