"""Benchmark leaks against a search that compares every window with every position."""

import random
import re

import numpy as np

from keyfold.llm.decontamination import find_leaks
from keyfold.llm.fm_index import FmIndex
from keyfold.llm.secrets import redacted

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def brute(text, items, window):
    words = re.findall(WORD, fold(text))
    hit, found = set(), set()
    for item, other in items:
        theirs = re.findall(WORD, fold(other))
        for at in range(max(1, len(theirs) - window + 1) if theirs else 0):
            phrase = theirs[at : at + window]
            for p in range(len(words) - len(phrase) + 1):
                if words[p : p + len(phrase)] == phrase:
                    hit.update(range(p, p + len(phrase)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.concatenate([np.append(rng.integers(1, 4, rng.integers(1, 40)), 0) for _ in range(30)])
    patterns = np.array([[a, b, c] for a in range(1, 5) for b in range(1, 5) for c in range(1, 5)])
    got = sorted(zip(*[x.tolist() for x in FmIndex(text).search(patterns)], strict=True))
    want = [
        (k, p) for k, pattern in enumerate(patterns) for p in range(len(text) - 2) if (text[p : p + 3] == pattern).all()
    ]
    assert got == want


def test_leaks_equal_brute_force(spark):
    rng = random.Random(7)
    words = ["été", "The", "a", "of", "x1", "naïve", "end"]

    def some(n):
        return rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=n))

    items = [(k, some(rng.randint(4, 9))) for k in range(12)] + [(12, "of end"), (13, "..."), (14, None), (12, "X1 x1 x1")]
    texts = [some(rng.randint(0, 60)) for _ in range(80)]
    texts += [None, "", "!!", items[0][1], items[3][1].upper(), f"zz {items[5][1]} zz {items[5][1]}", texts[0], texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("leak", docs_extra())
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r["leaks"] for r in find_leaks(docs, benchmark, window=5).collect()}
    for doc, text in enumerate(texts):
        r = got[doc]
        assert (r["n_words"], r["n_hit"], r["items"]) == brute(text, items, 5)


def docs_extra():
    from pyspark.sql import functions as F

    return F.lit("a column that the operator doesn't know")


def test_nothing_leaks_from_an_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    r = find_leaks(docs, nothing).first()["leaks"]
    assert (r["n_words"], r["n_hit"], r["items"], r["spans"]) == (3, 0, [], [])
    assert find_leaks(docs.limit(0), nothing).count() == 0


def test_removed_words_take_what_is_between_them(spark):
    docs = spark.createDataFrame([(1, "K\u00e9\U0001f600p this. One, two three! And this")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "one two three")], "item_id long, text string")
    found = find_leaks(docs, benchmark)
    assert found.select(redacted(found["text"], found["leaks.places"], mark="")).first()[0] == "K\u00e9\U0001f600p this. ! And this"
