"""Gradients against small changes of the weights, and predictions for texts that training left out."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from eventloom.llm import language

# Made-up words in the manner of three languages.
WORDS = {"en": "the this weather would thing further with shape", "de": "der schön nicht straße über wieder zwischen ein", "el": "και είναι στην από που δεν για μια"}


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = language.ByteNetwork.begin(["a", "b", "c"], 4, rng)
    names = ["bytes", "carry", "out", "bias"]
    for name in names:
        setattr(network, name, getattr(network, name).astype(np.float64))
    codes = rng.integers(97, 101, (6, 9))
    codes[2, 5:] = language.PAD
    truth = np.array([0, 1, 2, 2, 1, 0])

    def loss():
        found = network.probabilities(*network.read(codes))[:, np.arange(6), truth]
        return -np.log(found)[codes.T != language.PAD].mean()

    for name, gradient in zip(names, network.gradients(codes, truth), strict=True):
        weights = getattr(network, name)
        for place in rng.integers(0, weights.shape, (40, weights.ndim)):
            place = tuple(place) if name != "bytes" else (*place[:2], 97 + place[2] % 4, place[3])
            old, pair = weights[place], []
            for change in (1e-3, -1e-3):
                weights[place] = old + change
                pair.append(loss())
            weights[place] = old
            assert abs((pair[0] - pair[1]) / 2e-3 - gradient[place]) < 1e-5


def test_languages_of_new_texts(spark):
    rng = random.Random(2)
    text = lambda lang, n: " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))
    rows = [(i, text(lang, rng.randint(5, 300)), lang) for i, lang in enumerate(rng.choice(["en", "en", "en", "de", "el"]) for _ in range(600))]
    rows += [(i, None, "en") for i in range(600, 610)] + [(610, text("de", 50), None), (None, text("de", 50), "de"), (611, "", "el"), (5, rows[5][1], rows[5][2])]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    network = language.train(df, rounds=60)
    assert network.languages == ["de", "el", "en"]
    new = [(i, text(lang, n), lang) for i, (lang, n) in enumerate((lang, n) for lang in WORDS for n in (8, 40, 30_000))]
    odd = [(100, None, "und"), (101, "", "und"), (102, "12 + 3 = 15 …", "und")]
    found = language.detect_languages(spark.createDataFrame(new + odd, "score long, text string, language string"), network).collect()
    assert [r["language"] for r in found] == [r["document"]["language"] for r in found]
    assert all(0 < r["score"] <= 1 if r["language"] != "und" else r["score"] == 0 for r in found)


def test_without_labelled_texts(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    network = language.train(df)
    assert [r["language"] for r in language.detect_languages(df, network).collect()] == ["und"]
    assert language.detect_languages(df.where(F.lit(False)), network).count() == 0
