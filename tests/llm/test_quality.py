"""Text measures against plain Python, and the verdict on made-up lines."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from conftest import table_dir
from eventloom.llm.quality import clean_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORD.findall(text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i:i + 8])].append(i)
    repeated = {i + k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)


def test_measures(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "é" * 5, "a b\n\na b\n \na b", "x y " * 200, "one # two | <three>\x1c\x0b four", "日本 語　x y"]
    texts += [" ".join(rng.choice("abc") + rng.choice(["", "\n", "d"]) for _ in range(n)) for n in (8, 9, 40, 400)]
    texts += [r["text"] for r in spark.read.parquet(table_dir("odd") + "/documents.parquet").select("text").limit(300).collect()]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, kept string")
    for r in clean_lines(df).collect():
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"])
        assert got == measures(texts[r["document"]["doc_id"]] or ""), texts[r["document"]["doc_id"]]
        assert r["document"]["kept"] == "x" and not (r["base_failed"] and r["kept"])


def test_failing_lines_go_and_junk_is_rejected(spark):
    prose = "The committee met on Tuesday to discuss the new bridge, which had been closed since the spring floods.\n" \
            "Nobody expected the repairs to take this long, but the budget was small."
    made_up = {"clean": prose, "menu": f"Home\nNews | Sport | Weather\n{prose}\nAll rights reserved.",
               "links": "\n".join("News | Sport | Weather | Travel and leisure | Money" for _ in "ab") + "\nand so on | and | on | with | more | of | the | same",
               "symbols": " ".join(f"word{i}###" for i in range(40)) + "."}
    df = spark.createDataFrame(list(made_up.items()), "name string, text string")
    got = {r["document"]["name"]: (r["kept"], r["cleaned"]) for r in clean_lines(df).collect()}
    assert got["clean"] == got["menu"] == (True, prose)
    assert not got["links"][0] and not got["symbols"][0]
    assert clean_lines(df.limit(0)).count() == 0


def test_quotations_and_mentions_of_legal_phrases_stay(spark):
    filler = "The council then spent the rest of a long evening on the budget for roads, schools and the old harbour."
    prose = ["« Bonjour », dit la voisine en ouvrant la porte, et « bonsoir », répondit le facteur.",
             "»Guten Morgen«, sagte sie, »das Wetter ist heute schön«, und ging hinaus.",
             "»God morgon», sade hon, »i dag skiner solen», och gick ut.",
             f"{filler} One member asked who had read the privacy policy of the new library. {filler} {filler}"]
    junk = ["Home » News » Sport.", "Start›Shop›Shoes.", "News | Sport | Weather.", "© 2020 The Example Company. All rights reserved.",
            "By using this site you accept the terms of service and everything that they say about visitors. " * 3 + "Thank you."]
    df = spark.createDataFrame([(x,) for x in prose + junk], "text string")
    assert {r["document"]["text"]: r["cleaned"] for r in clean_lines(df).collect()} == {x: x for x in prose} | {x: "" for x in junk}


def test_other_scripts_and_wrapped_prose_stay(spark):
    hindi = "समिति ने मंगलवार को नए पुल पर चर्चा की, जो बसंत की बाढ़ के बाद से बंद था।\n" * 2
    urdu = "کمیٹی نے منگل کو نئے پل پر بات کی جو سیلاب کے بعد سے بند تھا۔\nکیا مرمت میں اتنا وقت لگے گا؟"
    wrapped = ("The committee met on a Tuesday to discuss the\nnew bridge, which had been closed since the floods\n"
               "in spring.\nNobody expected the repairs to take so long, but\nthe budget was small.")
    menu = "about the team here\ncontact us by mail\nread the old news\nsee all the offers"
    df = spark.createDataFrame([(x,) for x in (hindi, urdu, wrapped, menu)], "text string")
    assert {r["document"]["text"]: r["cleaned"] for r in clean_lines(df).collect()} == {hindi: hindi, urdu: urdu, wrapped: wrapped, menu: ""}
