"""Quality rules whose cutoffs carry a guarantee on falsely rejected documents.

Every document gets counts of its whole text. Fixed base rules drop texts that are too
short or mostly repetition. Beyond them, each rule of `RULES` rejects documents whose
ratio exceeds a cutoff, and the cutoffs come from labelled documents. `STEPS` tightens one
rule at a time, so its beginnings are settings of all rules together, from mildest to
strictest. In each stratum they are tested in this order: the exact binomial tail tests the
hypothesis "this setting rejects more than `max_false_rejection` of the good documents", and
the first setting that fails ends the series. As the order is fixed beforehand, every test
may use the whole level, `alpha` divided by the number of strata. Of the settings that pass,
the one whose rejected bad documents exceed the good ones by most wins. A stratum with too
few labels to prove any setting keeps everything the base rules keep.

All steps are built-in column functions; one pass over the texts yields a narrow table of
counts, and the calibration works on counts per stratum and setting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcast.llm.columns import WORD, free_name, read
from reefcast.storage import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Risk:
    """`max_false_rejection`: share of a stratum's good documents that all rules together
    may reject; `alpha`: chance that the guarantee fails for any stratum."""

    max_false_rejection: float = 0.02
    alpha: float = 0.05


# Ratio that a rule looks at; a document above the rule's cutoff goes.
RULES: dict[str, str] = {
    "symbols": "n_symbols / n_words",
    "repetition": "n_repeat_words / n_words",
    "repeated_lines": "100 * n_dup_lines / n_words",
    "long_words": "word_chars / n_words",
}
# Cutoffs in the order in which they are added. The order must not depend on the labels.
STEPS: tuple[tuple[str, float], ...] = (
    ("symbols", 1.0), ("repetition", 0.45), ("repeated_lines", 8.0), ("long_words", 15.0),
    ("symbols", 0.5), ("repetition", 0.4), ("repeated_lines", 5.0), ("long_words", 10.0),
    ("symbols", 0.3), ("repetition", 0.35), ("repeated_lines", 3.0), ("long_words", 8.0),
    ("symbols", 0.2), ("repetition", 0.3), ("repeated_lines", 2.0), ("long_words", 7.0),
    ("symbols", 0.1), ("repetition", 0.25), ("symbols", 0.05),
)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a struct column `counts` of the whole text's `COUNTS` (null text: zeros).

    An existing column `counts` is replaced. `n_repeat_words` counts the words inside
    three-word windows that occur at least twice in the text.
    """
    words, hashes, windows, starts = (free_name(n, docs) for n in ("words_", "hashes_", "windows_", "starts_"))
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    w = F.col(words)
    hashed = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    )
    # Where any window repeats, windows sorted by hash put equal ones side by side; their
    # start positions, sorted again, tell how many words they cover, each counted once.
    h = F.col(hashes)
    by_hash = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    s, p = F.col(windows), F.col(starts)
    repeated = F.filter(s, lambda x, j: (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]))
    covered = F.aggregate(
        F.transform(p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))),
        F.lit(0),
        lambda total, x: total + x,
    )
    return (
        docs.withColumn(words, F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
        .withColumn(hashes, F.when(F.size(w) >= 4, hashed))
        .withColumn(windows, F.when(F.size(F.array_distinct(h)) < F.size(h), by_hash))
        .withColumn(starts, F.sort_array(F.transform(repeated, lambda x: x["i"])))
        .withColumn(
            "counts",
            F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            ),
        )
        .drop(words, hashes, windows, starts)
    )


def base_failed(counts: Column) -> Column:
    """Too few words, or more than half of the words repeat earlier or later ones."""
    repeated = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    return (counts["n_words"] < MIN_WORDS) | repeated


def rule_value(rule: str, counts: Column) -> Column:
    """The ratio a rule looks at; null for a text without words."""
    top, bottom = (part.strip() for part in RULES[rule].split("/"))
    factor, _, field = top.rpartition("*")
    return F.lit(float(factor or 1)) * counts[field.strip()] / F.nullif(counts[bottom], F.lit(0))


def _log_factorial(n: Column) -> Column:
    """log(n!) by Stirling's series on n + 8, exact to about 1e-13."""
    x = n + F.lit(9.0)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    shift = F.lit(0.0)
    for i in range(1, 9):
        shift = shift + F.log(n + F.lit(float(i)))
    return series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below n * p; 1 at or above it.

    Terms are summed downwards from k as ratios to the k-th; terms more than 12 standard
    deviations below it add nothing in double precision.
    """
    k, n = k.cast("double"), n.cast("double")
    top = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
        + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p))
    )
    steps = F.least(k, F.ceil(12 * F.sqrt(n * p)) + 40).cast("int")
    sums = F.aggregate(
        F.sequence(F.lit(0), steps),
        F.struct(F.lit(0.0).alias("total"), F.lit(1.0).alias("term")),
        lambda a, i: F.struct(
            (a["total"] + a["term"]).alias("total"),
            (a["term"] * (k - i) / (n - k + i + 1) * ((1 - p) / p)).alias("term"),
        ),
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(top) * sums["total"]))


def choose_cutoffs(counted: DataFrame, labels: DataFrame, stratum: str, key: str = "doc_id", risk: Risk = Risk()) -> DataFrame:
    """One row per stratum and rule with a proven cutoff: stratum, rule, cutoff.

    `counted` holds `key`, `stratum` and the struct `counts`; `labels` holds `key` and
    `quality` (1 good, 0 bad; null labels and keys are left out, repeated labels count
    once, and a document with contradicting labels counts as good). Documents that the
    base rules reject don't count: the guarantee is about what the cutoffs add. A rule that
    rejects none of the bad documents is left out, which can only keep more.
    """
    marked = labels.where(F.col("quality").isNotNull()).groupBy(F.col(key).alias("key_")).agg(F.max("quality").alias("good_"))
    known = (
        counted.where(~base_failed(F.col("counts")))
        .select(F.col(key).alias("key_"), F.col(stratum).alias("stratum"), "counts")
        .join(marked, "key_")
    )
    # Settings only get stricter: a document that one rejects is rejected by all later ones.
    hits = [F.coalesce(rule_value(rule, F.col("counts")) > cutoff, F.lit(False)) for rule, cutoff in STEPS]
    first = F.coalesce(*(F.when(hit, F.lit(i)) for i, hit in enumerate(hits)), F.lit(len(STEPS)))
    good, count = F.col("good_") == 1, lambda hit: F.sum(hit.cast("long"))
    per = known.withColumn("first_", first).groupBy("stratum").agg(
        count(good).alias("n_good"),
        *(count(good & (F.col("first_") <= i)).alias(f"good_{i}") for i in range(len(STEPS))),
        *(count(~good & (F.col("first_") <= i)).alias(f"bad_{i}") for i in range(len(STEPS))),
        *(count(~good & hit).alias(f"own_{i}") for i, hit in enumerate(hits)),
    )
    settings = []
    for i in range(len(STEPS)):
        last = {rule: (j, cutoff) for j, (rule, cutoff) in enumerate(STEPS[: i + 1])}
        limits = F.array(*(
            F.struct(F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff"), F.col(f"own_{j}").alias("own")) for rule, (j, cutoff) in last.items()
        ))
        settings.append(F.struct(F.lit(i).alias("step"), F.col(f"good_{i}").alias("k"), F.col(f"bad_{i}").alias("bad"), limits.alias("limits")))
    n_strata = per.agg(F.greatest(F.count("*"), F.lit(1)).alias("n_strata"))
    # The rejected good documents never decrease along the series, and neither does the tail:
    # the settings that pass are those before the first that fails.
    return (
        per.crossJoin(F.broadcast(n_strata))  # one row
        .select("stratum", "n_good", "n_strata", F.inline(F.array(*settings)))
        .where(binomial_tail(F.col("k"), F.col("n_good"), risk.max_false_rejection) <= risk.alpha / F.col("n_strata"))
        .groupBy("stratum")
        .agg(F.max_by("limits", F.struct(F.col("bad") - F.col("k"), -F.col("step"))).alias("limits"))
        .select("stratum", F.inline("limits"))
        .where("own > 0")
        .drop("own")
    )


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """`counted` with boolean columns `base_failed` and `kept`, replacing any of that name.

    A document is kept if the base rules and every cutoff of its stratum let it pass.
    `cutoffs` has at most one row per stratum and rule, as `choose_cutoffs` returns it.
    """
    name, own = free_name("limits_", counted), free_name("stratum_", counted)
    limits = cutoffs.groupBy(F.col("stratum").alias(own)).agg(
        F.struct(*(F.max(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(rule) for rule in RULES)).alias(name)
    )
    joined = counted.join(limits, counted[stratum].eqNullSafe(F.col(own)), "left").drop(own)
    c, over = F.col("counts"), F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(rule_value(rule, c) > F.col(name)[rule], F.lit(False))
    return joined.withColumns({"base_failed": base_failed(c), "kept": ~base_failed(c) & ~over}).drop(name)


def quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """`docs` with `counts`, `base_failed` and `kept`, calibrated on `labels`.

    Any column may be null: a null text has no words and fails the base rules; documents
    with a null stratum form one. Repeated rows are judged alike. The counts are written
    once under the checkpoint folder, since calibration and verdict both read them.
    """
    counted = materialize(text_counts(docs))
    return judge(counted, choose_cutoffs(counted, labels, stratum, risk=risk), stratum)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document: doc_id, the counts, base_failed, kept."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    counted = materialize(text_counts(docs.select("doc_id", "lang", "text")).drop("text"))
    judged = judge(counted, choose_cutoffs(counted, labels, "lang"), "lang")
    return judged.select("doc_id", *(F.col("counts")[c].alias(c) for c in COUNTS), "base_failed", "kept")
