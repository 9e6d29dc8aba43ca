"""Ids written to files and read back, against the tokenizer itself; code lengths against an unlimited code."""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from eventloom.llm import token_files
from eventloom.llm.huffman import Codebook, code_lengths


def test_code_lengths_are_best_and_limited():
    rng = np.random.default_rng(2)
    counts = rng.integers(0, 1000, 300) ** 2
    heap = [int(c) for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    assert (code_lengths(counts, 30).astype(int) * counts).sum() == cost
    steep = 2 ** np.arange(30)
    lengths = code_lengths(steep, 8).astype(int)
    assert lengths.max() == 8 and sum(2.0 ** -lengths) <= 1


def test_codebook_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 255, 256, 257, 5000):
        ids = np.minimum(rng.geometric(0.01, n), 900) if n > 1 else np.full(n, 5)
        book = Codebook(code_lengths(np.bincount(ids, minlength=6), 12))
        assert (book.decode(*book.encode(ids), n) == ids).all()


def test_files_hold_what_the_tokenizer_says(spark, scratch_dir):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    texts = {7: "One  two\n\n three.", 3: None, -2: "", 5: "<|endoftext|> é 日本", 11: "word " * 3000, 12: " \t x"}
    texts |= {100 + i: f"text number {i} of many" for i in range(200)}
    df = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, place int").repartition(4)
    folder = f"file://{scratch_dir}/tokens"
    token_files.write_token_files(df, definition, folder)
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    want, start = [], 0
    for d in sorted(texts):
        ids = [*library.encode(texts[d] or "", add_special_tokens=False).ids, 0]
        want.append((d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in token_files.positions(token_files.read_token_files(spark, folder)).collect()) == want


def test_empty_table(spark, scratch_dir):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    folder = f"file://{scratch_dir}/tokens"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), definition, folder)
    assert token_files.positions(token_files.read_token_files(spark, folder)).count() == 0
