"""Scores against plain counting, chances that sum to one, held-out texts, and texts whose words are shuffled."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from keyfold.llm import bit_mixing, scoring
from keyfold.llm.shingles import find_words, hash_words
from keyfold.sources.store import Store

SCHEMA = "doc_id long, text string, kind string, training boolean"


def tokens(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", folded), None]


def made_up(n):
    """Texts in two made-up languages, with some rare words."""
    rng = random.Random(6)
    parts = {"x": ["tha", "ing", "er", "Un", "de"], "y": ["œuf", "ille", "ou", "ai", "que"]}
    rows = []
    for k in range(n):
        kind = rng.choice("xy")
        words = ["".join(rng.choices(parts[kind], k=rng.choice([1, 1, 1, 2, 2, 3]))) for _ in range(rng.randint(0, 60))]
        rows.append((k, rng.choice([" ", "\n"]).join(words), kind, k % 4 != 0))
    return [*rows, (n, None, None, True), (n + 1, "", "x", None), (n + 1, "", "x", False), (n + 2, "UNSEEN unseen", None, False)]


@pytest.mark.parametrize("common", [500_000, 3])
def test_base_scores_equal_plain_counts_and_the_model_beats_them(spark, common, monkeypatch):
    monkeypatch.setattr(scoring, "COMMON_WORDS", common)
    rows = made_up(400)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = scoring.WordModel(docs, Store.new_run(spark, "test_scoring")).scores(["doc_id", "training"]).collect()
    counts = Counter(t for _, text, _, training in rows if training for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    for r in got:
        words = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[t] > 0 for t in words), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in words), rel_tol=1e-9)
        assert r["score"] < 0
    held_out = [r for r in got if not r["training"] and r["n_tokens"] > 10]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_every_training_text_is_counted_whole(spark):
    texts = [text for _, text, _, training in made_up(400) if training]
    docs = spark.createDataFrame([(k, text, "x", True) for k, text in enumerate(texts)], SCHEMA)
    _, model = scoring.WordModel(docs, Store.new_run(spark, "test_scoring")).model.value
    learner = bit_mixing.Learner(model.code, 1 << model.slot_bits)
    learner.read([(t or "").encode() for t in texts])
    assert np.array_equal(model.table, bit_mixing.opinion(learner.counts))


def test_every_text_but_the_first_ones_teaches_weights():
    texts = [(t or "").encode() for _, t, _, _ in made_up(400) if t and len(t) > 50]
    learner = bit_mixing.Learner(bit_mixing.Spelling(np.zeros(0, np.int64), np.zeros(0, np.int64), bit_mixing.count_bytes(texts)), 1 << 12)
    learner.read(texts[: bit_mixing.TEXTS_AT_ONCE])
    for text in texts[bit_mixing.TEXTS_AT_ONCE :]:
        before = learner.lessons.copy()
        learner.read([text])
        assert not np.array_equal(learner.lessons, before)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x", False)], SCHEMA)
    r = scoring.WordModel(docs, Store.new_run(spark, "test_scoring")).scores(["doc_id"]).first()
    assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (3, 0, 0) and -320 < r["score"] < 0
    assert scoring.WordModel(docs.limit(0), Store.new_run(spark, "test_scoring")).scores(["doc_id"]).count() == 0


def reader(texts, known=(), slots=1 << 16):
    """A reader of these texts, in which the ``known`` words have codes of their own."""
    _, starts, ends, _ = find_words([b" ".join(known)])
    data = np.frombuffer(b" ".join(known), np.uint8)
    hashes = np.sort(hash_words(data, starts, ends).view(np.int64))
    code = bit_mixing.Spelling(hashes, np.full(len(hashes), 5), bit_mixing.count_bytes(texts))
    learner = bit_mixing.Learner(code, slots)
    learner.read(texts)
    model = bit_mixing.Reader(code, bit_mixing.opinion(learner.counts), bit_mixing.best_weights(learner.lessons))
    return lambda some: model.log10_chance(code.find(some))


def test_chances_of_the_next_byte_sum_to_one():
    chance = reader([b"tha thing er the", b"the thing", b"er"])
    # A text of one word is that byte, a space and the end; all such texts together are less than everything.
    one = 10 ** chance([bytes([b]) for b in range(256) if b not in b" \t\n\v\f\r" and not 65 <= b <= 90])
    assert 0 < one.sum() + 10 ** chance([b""])[0] < 1
    assert chance([b"the"])[0] > chance([b"qzx"])[0] + 2


@pytest.mark.parametrize("known", [(), (b"er", b"thing")])
def test_a_text_scores_the_same_in_any_company(known):
    chance, texts = reader([b"tha thing er the"] * 3, known), [b"", b"the thing", b"er " * 900, b"tha"]
    assert np.allclose(chance(texts), [chance([t])[0] for t in texts], rtol=1e-5)


@pytest.mark.parametrize("known", [(), (b"thing", b"er"), (b"a", b"b", b"thing", b"unseen")])
def test_spelled_bits_lead_back_to_the_text(known):
    texts = [b"The thing  er\ttha", b"", b"thing", "\u00e9 a b ".encode() * 3]
    data = np.frombuffer(b" ".join(known), np.uint8)
    _, starts, ends, _ = find_words([b" ".join(known)])
    hashes = hash_words(data, starts, ends).view(np.int64)
    names = [known[k] for k in np.argsort(hashes)]
    code = bit_mixing.Spelling(np.sort(hashes), np.arange(1, len(known) + 1), bit_mixing.count_bytes(texts))
    symbols, bounds, words = bit_mixing.running_text(code.find(texts))
    found, _, group, nodes, places = code.spell(symbols, bit_mixing.contexts(symbols, bounds, words), 12)
    slots = places[:, group] * 16 + nodes
    codes = {tuple(code.bits[a : a + n]): s for s, (a, n) in enumerate(zip(code.at, code.sizes, strict=True))}
    read, bit = [], ()
    for b in found:
        bit = (*bit, b)
        if bit in codes:
            s, bit = codes[bit], ()
            read.append(names[s - 256] + b" " if s >= 256 else bytes([s]))
    assert bit == () and slots.shape == (bit_mixing.CONTEXTS, len(found)) and 0 < slots.min() and slots.max() < 1 << 12
    assert b"".join(read) == b"".join(b"".join(w + b" " for w in t.lower().split()) + b"\n" for t in texts)
    assert [b - a for a, b in zip(bounds, bounds[1:])][1] == 1


def test_the_order_of_words_counts(spark):
    prose = "the old man went down to the sea and his boat was waiting there for him"
    words = prose.split()
    random.Random(3).shuffle(words)
    rows = [(k, prose, "x", True) for k in range(30)] + [(100, prose, "x", False), (101, " ".join(words), "x", False)]
    model = scoring.WordModel(spark.createDataFrame(rows, SCHEMA), Store.new_run(spark, "test_scoring"))
    got = {r["doc_id"]: r for r in model.scores(["doc_id"]).collect()}
    assert math.isclose(got[100]["base_score"], got[101]["base_score"])
    assert got[100]["score"] > got[101]["score"] + 5
