"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects documents in which some measure, such as symbols per word, exceeds a cutoff.  The
possible cutoffs are fixed beforehand.  One counts as safe in a stratum if the labelled good
documents there rule out, by an exact binomial test, that it rejects more than the allowed share of
good ones.  A rule's cutoffs are tested from mild to strict up to the first failure, which needs no
correction.  The test level is divided by the number of rules and strata (Bonferroni), so with the
stated confidence all chosen cutoffs keep their promise at once.

Strata with too few labels to certify anything share the cutoffs of a pool: these strata together and,
if that isn't enough, the next larger ones.  There the promise holds for the pool as a whole.  If even
all labels are too few, the rules reject nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sources.store import Store

#: Good documents of a stratum that all rules together may reject, and the chance that this fails anywhere.
FALSE_REJECTIONS = 0.05
ERROR_LEVEL = 0.05
#: Cutoffs that are tried for each measure: 1 % to 500 %, each a quarter above the one before.
CUTOFFS = [round(0.01 * 1.25**k, 6) for k in range(28)]
#: Terms of the binomial sum that are added one by one; a bound stands for the rest.
TERMS = 2000

#: Names the pool of strata; a stratum of its own is named by "=" and its value.
POOL = "pool"

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def with_measures(docs: DataFrame, name: str = "measures") -> DataFrame:
    """Add a struct of counts over the whole ``text``; a null text has no words and no lines."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def left_of(unwanted: str) -> Column:
        return F.length(F.regexp_replace(text, unwanted, "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # Each step is a projection of its own, which computes a column once however often the next one reads it.
    docs = docs.withColumns({"_words": F.array_remove(F.split(text, BLANK), ""), "_lines": lines})
    n = F.size("_words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda at: F.struct(_triple_hash(at).alias("h"), at.alias("at"))))
    docs = docs.withColumn("_windows", F.sort_array(windows))
    same = F.filter(
        F.transform(
            "_windows",
            lambda x, k: F.when(
                (x["h"] == F.get("_windows", k + 1)["h"]) | ((k > 0) & (x["h"] == F.get("_windows", F.greatest(k - 1, F.lit(0)))["h"])), x["at"]
            ),
        ),
        lambda at: at.isNotNull(),
    )
    docs = docs.withColumn("_repeated", F.sort_array(same))
    # A repeated window adds its three words, less those that the next one covers too.
    covered = F.transform("_repeated", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_repeated", k + 1) - at, F.lit(3))))
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        left_of(f"[^{SYMBOLS}]+").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        left_of(r"[^\p{Lu}]+").alias("n_capitals"),
        left_of("[^!?]+").alias("n_shouts"),
    )
    return docs.withColumn(name, measures).drop("_words", "_lines", "_windows", "_repeated")


def _triple_hash(at: Column) -> Column:
    return F.xxhash64(*[F.get("_words", at + k) for k in range(3)])


def base_failed(m: Column) -> Column:
    """Too short, or more than half of it repeated."""
    return (m["n_words"] < 50) | (m["n_repeat_words"] * 100 > m["n_words"] * 50)


def rates(m: Column) -> dict[str, Column]:
    """What the rules measure; a text without words has none of it."""

    def per(part: str, whole: str) -> Column:
        return F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0)

    return {
        "symbols": per("n_symbols", "n_words"),
        "repeated lines": per("n_dup_lines", "n_lines"),
        "repeated words": per("n_repeat_words", "n_words"),
        "capitals": per("n_capitals", "word_chars"),
        "shouts": per("n_shouts", "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = x * F.log(x) - x + F.log(x * 2 * math.pi) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(stirling)


def binomial_tail(n: Column, k: Column, share: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` trials; 1 where ``k`` isn't below the mean.

    Terms are added from ``k`` down.  If there are more than ``TERMS``, the rest is bounded from
    above by a geometric series, so a cutoff is never certified too early.
    """
    odds = share / (1 - share)
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    steps = F.aggregate(
        F.sequence(F.lit(0).cast("long"), F.least(k, F.lit(TERMS))),
        start,
        lambda a, i: F.struct(
            (a["term"] * (k - i) / ((n - k + i + 1) * odds)).alias("term"),
            (a["sum"] + a["term"] * (k - i) / ((n - k + i + 1) * odds)).alias("sum"),
        ),
    )
    falls = (k - TERMS) / ((n - k + TERMS) * odds)
    rest = F.when(k > TERMS, steps["term"] * falls / (1 - falls)).otherwise(0.0)
    return F.when(k >= n * share, 1.0).otherwise(F.least(F.lit(1.0), first * (steps["sum"] + rest)))


def _level(rate: Column) -> Column:
    """How many of the possible cutoffs a rate exceeds."""
    return F.size(F.filter(F.lit(CUTOFFS), lambda cutoff: rate > cutoff))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, store: Store) -> DataFrame:
    """``stratum`` and ``cutoffs``, a map from rule to cutoff, from labelled documents.

    ``measured`` has ``doc_id``, ``stratum`` and ``measures``; ``labels`` has ``doc_id`` and
    ``quality`` (1: good, 0: junk; of several labels the lowest holds; null: none).  All labelled
    documents count.  Of the safe cutoffs a rule takes the one that rejects most junk net of good
    documents, the mildest of equals; none if none rejects more junk than good.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality is not null")
    rules = rates(F.col("measures"))
    exceeded = [F.struct(F.lit(name).alias("rule"), _level(rate).alias("level")) for name, rate in rules.items()]
    counts = (
        measured.join(known, "doc_id")
        .select("stratum", "quality", F.explode(F.array(*exceeded)).alias("x"))
        .groupBy("stratum", "x.rule", "x.level")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("junk"))
    )
    # From here on there are at most as many rows as strata, rules and cutoffs.
    counts = store.materialize("label_counts", counts)
    strata = counts.groupBy("stratum").agg((F.sum("good") / len(rules)).alias("good"))
    tests, share = len(rules) * (strata.count() + 1), FALSE_REJECTIONS / len(rules)
    # With fewer good documents not even a cutoff that rejects none of them is safe.
    least = math.log(ERROR_LEVEL / tests) / math.log1p(-share)
    smaller = F.coalesce(F.sum("good").over(Window.orderBy("good", "stratum").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.when(F.col("good") >= least, F.concat(F.lit("="), "stratum"))
    strata = strata.select("stratum", own.alias("own"), F.when(own.isNull() | (smaller < least), POOL).alias("pool"))
    parts = strata.select("stratum", F.explode(F.array_compact(F.array("own", "pool"))).alias("part"))
    counts = counts.join(parts, "stratum").groupBy("part", "rule", "level").agg(F.sum("good").alias("good"), F.sum("junk").alias("junk"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS)))).alias("level")
    grid = counts.select("part", "rule").distinct().select("part", "rule", levels)
    counts = grid.join(counts, ["part", "rule", "level"], "left").fillna(0, ["good", "junk"])
    every, above = Window.partitionBy("part", "rule"), Window.partitionBy("part", "rule").orderBy(F.desc("level"))
    tried = counts.select(
        "part", "rule", "level",
        F.sum("good").over(every).alias("n"),
        F.sum("good").over(above).alias("lost"),
        F.sum("junk").over(above).alias("caught"),
    ).where("level > 0")
    # The risk grows from mild to strict cutoffs, so the safe ones are those before the first failure.
    risk = binomial_tail(F.col("n"), F.col("lost"), share)
    safe = tried.where((risk * tests <= ERROR_LEVEL) & (F.col("caught") > F.col("lost")))
    best = safe.groupBy("part", "rule").agg(F.max(F.struct(F.col("caught") - F.col("lost"), "level"))["level"].alias("level"))
    cutoff = F.get(F.lit(CUTOFFS), F.col("level") - 1)
    chosen = best.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("rule", cutoff))).alias("cutoffs"))
    every_stratum = measured.select("stratum").distinct().join(strata, "stratum", "left")
    part = F.coalesce("own", F.lit(POOL)).alias("part")
    return store.materialize("cutoffs", every_stratum.select("stratum", part).join(chosen, "part").drop("part"))


def with_verdicts(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``: whether neither the base rules nor a certified one reject the document."""
    over = [F.coalesce(rate > F.col("cutoffs")[name], F.lit(False)) for name, rate in rates(F.col("measures")).items()]
    failed = base_failed(F.col("measures"))
    joined = measured.join(cutoffs, "stratum", "left")
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~F.array_contains(F.array(*over), True)}).drop("cutoffs")
