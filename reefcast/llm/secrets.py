"""Secret scan with corpus-wide ownership counts.

Three fixed patterns find credentials by their form. Beyond them, long mixed strings are
candidates whose form alone proves nothing: an example key copied out of a manual looks
like a live one. Their hashes are therefore counted over the whole corpus by distinct
repositories and owners; a string that only one owner has looks live and is reported,
one that several owners share is a widely copied example and is not.

Java's regular expressions give the matched strings and the pieces between them; running
sums over their lengths give each match's place in code points, so everything stays in
built-in functions. Texts are read once; the table that is joined and counted holds only
the matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcast.llm.columns import free_name, read
from reefcast.storage import materialize

# Letters of the first pattern match in either case.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# Strings of 20 or more characters with a digit, an upper-case and a lower-case letter.
MIXED = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "mixed")
MIN_VALUE = 8
MAX_OWNERS = 1


def _spans(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Matches as structs start, end (exclusive), kind and value (the given group)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), values.alias("value"))
    empty = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda a, x: F.when(
            x["match"].isNotNull(),
            F.struct(
                (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
                F.concat(a["spans"], F.array(F.struct(
                    (a["at"] + F.length(x["gap"])).alias("start"),
                    (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
                    F.lit(kind).alias("kind"), x["value"].alias("value"),
                ))).alias("spans"),
            ),
        ).otherwise(a),
    )["spans"]
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def _in_order(spans: Column) -> Column:
    """By start, then by the order of `KINDS`, then by end."""
    rank = {kind: i for i, kind in enumerate(KINDS)}
    place = lambda s: F.struct(s["start"], F.element_at(F.create_map(*(F.lit(x) for kv in rank.items() for x in kv)), s["kind"]).alias("k"), s["end"], s["kind"].alias("kind"))
    return F.transform(F.array_sort(F.transform(spans, place)), lambda s: F.struct(s["start"], s["end"], s["kind"]))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, text: str = "text", keep: tuple[str, ...] = ("doc_id",), max_owners: int = MAX_OWNERS) -> DataFrame:
    """The columns `keep` of every document with `secrets`, a struct of span arrays.

    `secrets.base` holds the matches of the fixed patterns, `secrets.found` these and the
    mixed strings with at most `max_owners` owners in the corpus, and
    `secrets.copied` the number of candidates (of any kind) that more owners have. A null
    text has none; null owners or repositories count as one each. Repeated rows are
    scanned separately and count for the same owner.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(_spans(whole, ASSIGN, "assign", 2), lambda s: F.length(s["value"]) >= MIN_VALUE)
    mixed = F.filter(_spans(whole, MIXED, "mixed"), lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[a-z]"))
    hashed = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], F.xxhash64(s["value"]).alias("hash")))
    scanned = materialize(docs.select(
        F.struct(*keep).alias("doc"), F.monotonically_increasing_id().alias("row"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"), F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        hashed(F.concat(assign, _spans(whole, ACCESS, "access"), _spans(whole, HEX, "hex"))).alias("base"), hashed(mixed).alias("mixed"),
    ))
    each = scanned.where((F.size("base") > 0) | (F.size("mixed") > 0)).select(
        "row", "owner", "repository", F.explode(F.concat("base", "mixed")).alias("s")
    )
    # Two levels of partial aggregation: a string that is copied everywhere shrinks to one
    # row per owner and repository in each task before it is shuffled.
    spread = (
        each.select("s.hash", "owner", "repository").distinct()
        .groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
    )
    judged = (
        each.join(spread, each["s.hash"] == spread["hash"])
        .groupBy("row").agg(
            F.collect_list(F.when((F.col("s.kind") == "mixed") & (F.col("owners") <= max_owners), F.struct("s.start", "s.end", "s.kind"))).alias("live"),
            F.sum((F.col("owners") > max_owners).cast("long")).alias("copied"),
            F.max("repositories").alias("repositories"),
        )
    )
    base = F.transform("base", lambda s: F.struct(s["start"], s["end"], s["kind"]))
    live = F.coalesce(F.col("live"), F.array().cast("array<struct<start:int,end:int,kind:string>>"))
    return scanned.join(judged, "row", "left").select(
        "doc.*",
        F.struct(
            _in_order(base).alias("base"), _in_order(F.concat(base, live)).alias("found"),
            F.coalesce("copied", F.lit(0)).alias("copied"), F.coalesce("repositories", F.lit(0)).alias("repositories"),
        ).alias(free_name("secrets", docs.select(*keep))),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the fixed patterns' spans, all spans.

    The tables name no repository, so a source's documents of one language stand for a
    repository, and the source for its owner.
    """
    docs = read(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    found = scan_secrets(docs, F.struct("source", "lang").cast("string"), F.col("source"))
    count = lambda kind: F.size(F.filter("secrets.base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(span_text(F.col("secrets.base")), 256).alias("base_sha256"), span_text(F.col("secrets.found")).alias("spans"),
        F.col("secrets.copied").alias("n_copied"),
    )
