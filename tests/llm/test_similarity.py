"""Similar documents against a comparison of all pairs."""

import random
import re

import numpy as np

from keyfold.llm import similarity
from keyfold.llm.shingles import Fragments, shingle_sets
from keyfold.sources.store import Store


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or {tuple(words)}


def brute(texts, width, percent):
    sets = [shingles(t, width) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(k, len(s), g) for k, (s, g) in enumerate(zip(sets, group, strict=True))]


def texts_with_copies(rng):
    words = [f"w{i}" for i in range(300)] + ["Été", "the"]
    passage = " ".join(rng.choices(words, k=40))
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one two four", "a b c d", "a b c d e", "ß"]
    for size in (9, 30, 80, 200):
        for _ in range(6):
            base = rng.choices(words, k=size)
            for edits in (0, 0, 1, 1, 2, 3, 5, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = rng.choice(words)
                texts.append(rng.choice([" ", "\n"]).join(copy))
            texts.append(f"{' '.join(base[:30])} {passage}")
    rng.shuffle(texts)
    return texts


def test_shingle_sets_have_the_sizes_and_overlaps_of_the_words():
    texts = texts_with_copies(random.Random(3))[:60]
    got = shingle_sets([(t or "").encode() for t in texts])
    want = [shingles(t, 4) for t in texts]
    assert [len(s) for s in got] == [len(s) for s in want]
    for a, b in zip(range(59), range(1, 60), strict=True):
        assert len(np.intersect1d(got[a], got[b])) == len(want[a] & want[b])


def test_groups_equal_brute_force(spark):
    for seed, width, percent in [(1, 4, 85), (2, 5, 80)]:
        texts = texts_with_copies(random.Random(seed))
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        store = Store.new_run(spark, "test_similarity")
        join = similarity.ShingleJoin(docs, store, width, percent)
        grouped = similarity.smallest_of_group(join.groups(["doc_id"]), "doc_id", "component_id", store)
        got = sorted(tuple(r) for r in grouped.select("doc_id", "n_shingles", "component_id").collect())
        assert got == brute(texts, width, percent)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    join = similarity.ShingleJoin(docs, Store.new_run(spark, "test_similarity"))
    assert join.groups(["doc_id"]).count() == 0


def kept_signatures(shingles, fragments, rng, unshared):
    """What a set keeps where others share its signatures as often as ``rng`` says; ``unshared`` ones are gone first."""
    by_class = {}
    for signature, room in zip(*(x.tolist() for x in fragments.signatures(shingles))):
        if signature not in unshared:
            by_class.setdefault(room >> 17, []).append((-(room >> 16 & 1), -random.Random(signature ^ rng).random(), signature, room & 65535))
    return {s[2] for rows in by_class.values() for place, s in enumerate(sorted(rows), 1) if place > s[3]}


def test_no_borderline_link_is_lost():
    """Sets that are just similar enough share a signature after each has left out what it may."""
    rng = np.random.default_rng(8)
    for percent, sizes in ((85, (40, 34)), (80, (40, 32)), (85, (400, 340)), (80, (15, 12)), (80, (105, 84))):
        fragments = Fragments(percent)
        for trial in range(4000 if sizes[0] < 100 else 300):
            words = rng.integers(0, 1 << 64, sizes[0], np.uint64, endpoint=False)
            cut = rng.integers(0, sizes[0] - sizes[1] + 1)
            a, b = np.sort(words), np.sort(words[cut : cut + sizes[1]])
            if trial % 2:  # each has shingles of its own
                own = (sizes[0] - sizes[1]) // 2
                a, b = np.sort(words[own:]), np.sort(words[: len(words) - own])
            named = [set(fragments.signatures(x)[0].tolist()) for x in (a, b)]
            alone = {s for s in named[0] ^ named[1] if s % 3}
            assert kept_signatures(a, fragments, trial, alone) & kept_signatures(b, fragments, trial, alone), (percent, sizes, trial)
