"""Groups spelling variants: each word finds the words one inserted, deleted or replaced letter away.

Words are arranged in a trie by their letter counts, one letter group at each
level.  One edit changes the counts by at most one surplus and one deficit letter,
so a search goes down the trie depth first and spends a budget of one each.  The
words that it reaches are compared letter by letter.

The top of the trie is spread over the cluster: a bucket holds the words with the
same counts in a few coarse groups.  Every word also visits the buckets that one
edit leads to, those with larger counts only, so that two buckets meet once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm import textbytes as tb

# Letter groups inside a bucket, and the most words a bucket should hold.
GROUPS = 16
BUCKET_WORDS = 50_000
# Words per task.
TASK_WORDS = 10_000
# Pairs of words, and letters of such pairs, that are compared at a time.
BLOCK = 1 << 16
CELLS = 1 << 20

_LATIN = np.zeros(256, bool)
_LATIN[65:91] = _LATIN[97:123] = True


def count_words(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` for all runs of Latin letters with at least ``shortest`` letters and ``least`` occurrences.

    Letters are A-Z, which are lower-cased, a-z and the characters from À to ÿ,
    which aren't.  A null text has no words.
    """
    counted = docs.select(F.coalesce(text, F.lit("")).alias("text")).mapInArrow(lambda batches: _runs(batches, shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def letter_runs(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of all unbroken runs of letters that are long enough."""
    # Characters from À to ÿ are two bytes, of which only they have the first.
    wide = data == 0xC3
    inside = _LATIN[data] | wide
    inside[1:] |= wide[:-1]
    starts, ends, _ = tb.word_spans(data, offsets, inside)
    letters = np.r_[0, np.cumsum(~wide)]
    long = letters[ends] - letters[starts] >= shortest
    return starts[long], ends[long]


def _runs(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in tb.text_slices(batch):
            starts, ends = letter_runs(data, offsets, shortest)
            places = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
            letters = tb.LOWER[data[tb.ranges(starts, ends - starts)]]
            yield _counted(pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(letters)), "word")


def _counted(values: pa.Array, name: str) -> pa.RecordBatch:
    distinct = values.value_counts()
    return pa.record_batch([distinct.field("values"), distinct.field("counts")], [name, "n"])


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Finds the usual form of each word of a table with one row per ``word`` and its count ``n``.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  The form
    is the most frequent near word (ties: the first in code point order) if it is
    at least ``ratio`` times as frequent, else null.  The root is the last word
    reached by following forms, or the word itself.  Null words take no part;
    other columns are left out.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = words.where("word is not null").select("word", F.col("n").cast("long").alias("n")).checkpoint()
    groups, tasks = _coarse_groups(words), 1 + words.count() // TASK_WORDS
    placed = words.mapInArrow(lambda batches: _visits(batches, groups), "bucket binary, own boolean, words array<string>, n array<long>")
    near = placed.repartition(tasks, "bucket").groupBy("bucket").applyInArrow(_near_words, "word string, n long, n_near long, best string, best_n long")
    form = F.when(F.col("best_n") >= ratio * F.col("n"), F.col("best"))
    found = (near.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"),
                                      F.min_by(F.struct("best", "best_n"), F.struct(-F.coalesce("best_n", F.lit(0)), "best")).alias("near"))
             .select("word", "n", "n_near", "near.*").withColumn("form", form)
             .withColumn("form_n", F.when(F.col("form").isNotNull(), F.col("best_n"))).drop("best", "best_n").checkpoint())
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(links: DataFrame) -> DataFrame:
    """Follows links from word to root to their end, twice as far in each round; links never form a circle."""
    while True:
        links = links.checkpoint()
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def _coarse_groups(words: DataFrame) -> int:
    """The number of coarse groups with which no bucket holds too many words."""
    for groups in (4, 6, 8, 12):
        keys = words.mapInArrow(lambda batches, g=groups: _buckets(batches, g), "bucket binary, n long")
        if (keys.groupBy("bucket").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0) <= BUCKET_WORDS:
            return groups
    return GROUPS


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words with a zero before, between and after them, and where each word begins and ends."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\0")[0].as_py()
    points = np.frombuffer(f"\0{joined}\0".encode("utf-32-le"), np.uint32)
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + 1)
    return points, ends - sizes, ends


def _counts(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: int) -> np.ndarray:
    """How many letters of each group every word has."""
    row = np.repeat(np.arange(len(starts)), ends - starts)
    group = points[tb.ranges(starts, ends - starts)] % groups
    return np.bincount(row * groups + group, minlength=len(starts) * groups).reshape(-1, groups).astype(np.int32)


def _keys(counts: np.ndarray) -> pa.Array:
    return tb.binary_rows(counts.ravel(), np.arange(len(counts) + 1) * counts.shape[1])


def _buckets(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _counted(_keys(_counts(*_letters(batch["word"]), groups)), "bucket")


def _visits(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Each word in its own bucket and in those that one edit leads to, if the first count that differs grows."""
    one = np.eye(groups, dtype=np.int32)
    steps = [np.zeros(groups, np.int32), *one, *[one[i] - one[j] for i in range(groups) for j in range(i + 1, groups)]]
    for batch in batches:
        counts = _counts(*_letters(batch["word"]), groups)
        reached = np.concatenate([np.c_[counts + step, np.full(len(counts), not step.any())] for step in steps]).astype(np.int32)
        word = np.tile(np.arange(len(counts)), len(steps))
        order = np.lexsort(reached.T)
        order = order[(reached[order] >= 0).all(axis=1)]
        reached, word = reached[order], pa.array(word[order])
        heads = np.r_[True, (reached[1:] != reached[:-1]).any(axis=1)]
        edges = np.r_[np.flatnonzero(heads), len(order)].astype(np.int32)
        yield pa.record_batch([_keys(reached[heads, :-1]), pa.array(reached[heads, -1] == 1),
                               pa.ListArray.from_arrays(edges, batch["word"].take(word)), pa.ListArray.from_arrays(edges, batch["n"].take(word))],
                              ["bucket", "own", "words", "n"])


def _unary(counts: np.ndarray) -> np.ndarray:
    """Counts as bits: as many of a group's four as the word has letters of the group."""
    bits = (counts[:, :, None] > np.arange(64 // GROUPS)).reshape(len(counts), 64)
    return np.packbits(bits, axis=1).view(np.uint64).ravel()


def _reached(tree: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``counts`` and of the sorted ``tree`` that may differ by at most one surplus and one deficit letter."""
    levels, stored, sought = tree.shape[1], _unary(tree), _unary(counts)

    def visit(level: int, first: int, last: int, rows: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        if level < levels and (last - first) * len(rows) > BLOCK:
            for a, b in pairwise((first + tb.stretches(tree[first:last, level])).tolist()):
                more = counts[rows, level] - tree[a, level]
                s, d = surplus - np.maximum(more, 0), deficit - np.maximum(-more, 0)
                left = (s >= 0) & (d >= 0)
                if left.any():
                    yield from visit(level + 1, a, b, rows[left], s[left], d[left])
            return
        # A small subtree is searched in one go, a long leaf in parts: bits that only one word has are its surplus.
        step = max(1, BLOCK // (last - first))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            differ = sought[part][:, None] ^ stored[first:last]
            surplus = np.bitwise_count(differ & stored[first:last])
            row, word = np.nonzero((surplus <= 1) & (np.bitwise_count(differ) - surplus <= 1))
            yield part[row], first + word

    budget = np.ones(len(counts), np.int32)
    yield from visit(0, 0, len(tree), np.arange(len(counts)), budget, budget)


def _neighbours(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The pairs of adjacent letters of each word as 64 bits; one edit changes at most two pairs into two others."""
    pair = tb.mix(points[:-1].astype(np.uint64) << np.uint64(32) | points[1:]) & np.uint64(63)
    return np.bitwise_or.reduceat(np.uint64(1) << pair, starts - 1)


def _one_edit(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether different words ``a`` and ``b``, with ``b`` no shorter, are one edit apart.

    They are if the letters that agree from the front and from the back leave at
    most one letter of ``b``.
    """
    near = np.zeros(len(a), bool)
    sizes = ends[b] - starts[b]
    for size in np.unique(sizes).tolist():
        chosen, places = np.flatnonzero(sizes == size), np.arange(size)
        for at in range(0, len(chosen), max(1, CELLS // size)):
            rows = chosen[at:at + max(1, CELLS // size)]
            x, y = a[rows], b[rows]
            # A shorter word ends in a zero, which no letter equals.
            front = points[starts[x][:, None] + places] != points[starts[y][:, None] + places]
            back = points[ends[x][:, None] - 1 - places] != points[ends[y][:, None] - 1 - places]
            near[rows] = front.argmax(axis=1) + back.argmax(axis=1) >= size - 1
    return near


def _near_words(table: pa.Table) -> pa.Table:
    """Near words within one bucket, for its own words and its visitors."""
    own = np.repeat(table["own"].to_numpy(), pc.list_value_length(table["words"]).to_numpy())
    words = pc.list_flatten(table["words"]).combine_chunks()
    order = pc.sort_indices(words)
    words, own, n = words.take(order), own[order], pc.list_flatten(table["n"]).to_numpy()[order]
    points, starts, ends = _letters(words)
    counts = _counts(points, starts, ends, GROUPS)
    held = np.flatnonzero(own)
    held = held[np.lexsort(counts[held].T[::-1])]
    neighbours, found = _neighbours(points, starts), [np.zeros((2, 0), np.int64)]
    for row, at in _reached(counts[held], counts) if len(held) else ():
        word = held[at]
        # All own words search, so each of their pairs comes up twice; one of the two is compared.
        once = ((row < word) | ~own[row]) & (np.bitwise_count(neighbours[row] ^ neighbours[word]) <= 4)
        row, word = row[once], word[once]
        near = _one_edit(points, starts, ends, row, word)
        found.append(np.stack([row[near], word[near]]))
    pairs = np.concatenate(found, axis=1)
    word, other = np.concatenate([pairs, pairs[::-1]], axis=1)
    order = np.lexsort((other, -n[other], word))
    word, other = word[order], other[order]
    n_near = np.bincount(word, minlength=len(words))
    best = np.full(len(words), -1)
    heads = tb.stretches(word)[:-1] if len(word) else np.zeros(0, np.int64)
    best[word[heads]] = other[heads]
    shown = np.flatnonzero(own | (n_near > 0))
    best = pa.array(best[shown], mask=best[shown] < 0)
    return pa.table({"word": words.take(pa.array(shown)), "n": n[shown], "n_near": n_near[shown],
                     "best": words.take(best), "best_n": pa.array(n).take(best)})
