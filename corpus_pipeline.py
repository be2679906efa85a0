"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes it as Parquet
under the session's checkpoint folder and hands what it reads back to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reefcast.llm import jaccard_join, line_dedup, mixing, quality, segmentation
from reefcast.llm.columns import read
from reefcast.storage import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the base rules or a cutoff proven on the labels."""
    judged = quality.quality_rules(docs, read(spark, sf_dir, "labels"))
    return judged.where("kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that nearly repeat an earlier one, and documents left without words."""
    done = line_dedup.dedup_lines(docs)
    emptied = (F.col("lines.removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return done.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with `segments`, their n best segmentations, and `ids`, those of the best.

    Training can draw from the segmentations, so that a model sees words cut in several ways.
    """
    encoded = segmentation.encode(docs, segmentation.default_model())
    return encoded.withColumn("ids", F.col("segments")[0]["ids"])


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
