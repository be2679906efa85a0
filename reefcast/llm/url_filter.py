"""Allow or block web addresses: by rules where one fits, else by trees grown from the ruled ones.

A rule is a host and the start of a path, such as `example.com/en/`. It fits its host and
all subdomains. The addresses that a rule decides are the labelled ones: gradient-boosted
trees learn from them how blocked addresses look, and judge all others. The features are
lengths, depths, the share of digits, the entropy of the characters, the number of
parameters, and how often the host's last label and the path's first folder are blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcast.llm.columns import lower_ascii, read
from reefcast.storage import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"
RULES = (
    (ALLOW, "com/"),
    (BLOCK, "example.com/en/"),
    (ALLOW, "www.example.com/en/"),
    (BLOCK, "net/es/"),
    (BLOCK, "net/fr/"),
)
# The trees are grown on about this many labelled addresses, chosen by hash; all others
# count in the statistics only.
TRAINING_ROWS = 4000
# A part's share is smoothed as if so many more were, half of them blocked.
PRIOR_ROWS = 20
PARTS = ("suffix", "folder")
FEATURES = (
    "url_length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters",
    *(f"{part}_blocked" for part in PARTS),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host with A-Z in lower case, path) of an address; both empty for null or without `://`."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the rules that fit, as a struct (verdict, rule); null if none does."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        found = F.when(fits(rule), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character; 0 for an empty text."""
    n = F.length(text)
    times = F.transform(F.array_distinct(F.split(text, "")), lambda c: n - F.length(F.replace(text, c, F.lit(""))))
    bits = F.aggregate(times, F.lit(0.0), lambda acc, k: acc - F.when(k > 0, k / n * F.log2(k / n)).otherwise(0.0))
    return F.when(n > 0, bits).otherwise(0.0)


def _lexical(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = split_url(F.col("url"))
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    return rows.select(
        "*",
        matching_rule(F.col("host"), F.col("path"), rules).alias("ruled"),
        # Which half of the labelled addresses this one belongs to.
        F.pmod(F.xxhash64("url", "page_id"), F.lit(2)).alias("half"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.regexp_extract("path", r"^/([^/]*)/", 1).alias("folder"),
        F.length(url).alias("url_length"),
        F.length("host").alias("host_length"),
        F.regexp_count("host", F.lit(r"\.")).alias("host_depth"),
        F.regexp_count("path", F.lit("/")).alias("path_depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1))).alias("digit_ratio"),
        _entropy(url).alias("entropy"),
        F.regexp_count(query, F.lit("[^&]+")).alias("parameters"),
    )


def _with_statistics(rows: DataFrame) -> DataFrame:
    """Adds the blocked share of each part among all labelled addresses with it.

    The share for a labelled address comes from the half of the labelled ones that it is not
    in, so that the trees never see an address's own label.
    """
    labelled, blocked = F.col("ruled").isNotNull(), F.col("ruled.verdict") == BLOCK
    for part in PARTS:
        seen = [F.count_if(labelled & (F.col("half") == h)).alias(f"labelled{h}") for h in (0, 1)]
        bad = [F.count_if(blocked & (F.col("half") == h)).alias(f"blocked{h}") for h in (0, 1)]
        counts = rows.groupBy(part).agg(*seen, *bad)
        used = lambda name: reduce(
            Column.__add__, [F.when(labelled & (F.col("half") == h), 0).otherwise(F.col(f"{name}{h}")) for h in (0, 1)]
        )
        share = (used("blocked") + PRIOR_ROWS / 2) / (used("labelled") + PRIOR_ROWS)
        rows = rows.join(broadcast_if_small(materialize(counts)), part).select(
            *rows.columns, share.alias(f"{part}_blocked")
        )
    return rows


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """`pages` (page_id, url) -> page_id, host, path, rule, verdict, block_score; a row for each row.

    `rule` is the longest rule that fits, else null. `block_score` is the trees' probability
    that an address is blocked, given for ruled ones too; from 0.5 on they block. Null, empty
    and hostless addresses have an empty host and path and are judged like all others. If the
    rules decide no address, all are allowed; if they decide all alike, the others follow
    them. Repeated rows are judged alike; further columns are left out.
    """
    rows = materialize(_with_statistics(_lexical(pages, rules)))
    labels = rows.where("ruled is not null").agg(F.count("*"), F.count_if(F.col("ruled.verdict") == BLOCK)).first()
    if 0 < labels[1] < labels[0]:
        chosen = F.pmod(F.xxhash64("page_id", "url", F.lit("train")), F.lit(labels[0])) < training_rows
        label = (F.col("ruled.verdict") == BLOCK).cast("double").alias("label")
        training = materialize(rows.where("ruled is not null").where(chosen).select(*FEATURES, label).repartition(1))
        features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        if training.select("label").distinct().count() == 2:
            trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=1).fit(features.transform(training))
            judged = trees.transform(features.transform(rows))
            score = vector_to_array("probability")[1]
        else:
            judged, score = rows, F.lit(labels[1] / labels[0])
    else:
        judged, score = rows, F.lit(float(labels[1] > 0))
    own = F.when(score >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", own).alias("verdict"), score.alias("block_score"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every address of the table `pages`."""
    return judge_urls(read(spark, folder, "pages"))
