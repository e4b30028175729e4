"""Text measures against plain Python, binomial tails against exact sums, and cutoffs on made-up labels."""

import math
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from keyfold.llm import quality
from keyfold.sources.store import Store

WORD = r"[^\x20\x09-\x0D]+"


def brute(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {p + k for p, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(lines), sum(c.isupper() for c in text), sum(c in "!?" for c in text),
    )


def test_measures_equal_brute_force(spark):
    rng = random.Random(2)
    some = ["a", "b", "É𝒳", "#x", "Ü!", "c|d", " ", "x\x1cy"]
    texts = [None, "", " \n\t", "one", "a a a", "a a a a", "x y\nx y\n\nx y \n", "\x0b\x0c"]
    texts += [rng.choice([" ", "\n", "  ", " \n"]).join(rng.choices(some, k=rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_words", F.lit("clash"))
    got = {r["doc_id"]: tuple(r["measures"]) for r in quality.with_measures(docs).collect()}
    assert got == {k: brute(t) for k, t in enumerate(texts)}


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 5, 19, 40, 300, 2500) for k in (0, 1, 2, 7, 20) if k <= n]
    got = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality.binomial_tail(F.col("n"), F.col("k"), 0.01)).collect()
    p = Fraction(1, 100)
    for n, k, tail in got:
        exact = float(sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)))
        assert tail == 1.0 if 100 * k >= n else math.isclose(tail, exact, rel_tol=1e-9)


def made_up(spark, n, junk_share=0.2):
    """Labelled documents whose junk has many symbols; in stratum 'few' there are hardly any labels."""
    rng = random.Random(5)
    rows, labels = [], []
    for k in range(n):
        junk = rng.random() < junk_share
        words = [f"w{rng.randrange(10**6)}" + ("%%" if junk or rng.random() < 0.01 else "") for _ in range(60)]
        rows.append((k, " ".join(words), "few" if k % 50 == 0 else "many"))
        labels.append((k, 0 if junk else 1))
    return (
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        spark.createDataFrame([*labels, (None, 1), (1, None), (10**9, 0)], "doc_id long, quality int"),
    )


def judged(spark, docs, labels):
    store = Store.new_run(spark, "test_quality")
    measured = quality.with_measures(docs).select("doc_id", F.col("lang").alias("stratum"), "measures")
    cutoffs = quality.certified_cutoffs(measured, labels, store)
    return quality.with_verdicts(measured, cutoffs), cutoffs


def test_certified_cutoffs_reject_junk_and_keep_good_documents(spark):
    docs, labels = made_up(spark, 3000)
    verdicts, cutoffs = judged(spark, docs, labels)
    assert sorted(r["stratum"] for r in cutoffs.collect()) == ["few", "many"]
    rows = verdicts.join(labels.where("quality is not null"), "doc_id").groupBy("stratum", "quality").agg(F.avg(F.col("kept").cast("int")))
    shares = {(s, q): share for s, q, share in rows.collect()}
    assert shares["many", 0] == 0 and shares["many", 1] > 0.99
    assert shares["few", 0] == 0 and shares["few", 1] > 0.9


def test_few_labels_and_none_get_the_cutoffs_of_a_pool(spark):
    docs, labels = made_up(spark, 1000)
    langs = F.when(F.col("doc_id") % 100 == 7, "none").otherwise(F.concat(F.lit("l"), F.col("doc_id") % 3))
    docs = docs.withColumn("lang", langs)
    labels = labels.where("doc_id % 100 != 7")
    verdicts, cutoffs = judged(spark, docs, labels)
    assert sorted(r["stratum"] for r in cutoffs.collect()) == ["l0", "l1", "l2", "none"]
    rows = verdicts.select("stratum", "measures.n_symbols", "kept").collect()
    junk = [r for r in rows if r["n_symbols"] > 100]
    assert {r["stratum"] for r in junk} == {"l0", "l1", "l2", "none"} and not any(r["kept"] for r in junk)


def test_without_labels_only_the_base_rules_reject(spark):
    docs, labels = made_up(spark, 20)
    docs = docs.unionByName(spark.createDataFrame([(50, None, None), (51, "a b c " * 30, "x")], docs.schema))
    verdicts, cutoffs = judged(spark, docs, labels.limit(0))
    assert cutoffs.count() == 0
    assert {r["doc_id"] for r in verdicts.where("not kept").collect()} == {50, 51}
    assert verdicts.where("base_failed = kept").count() == 0
    assert judged(spark, docs.limit(0), labels)[0].count() == 0
