"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, text string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """Clean texts, an exact and a near copy, a too short text, and one without text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9)))
    clean = ["\n".join(" ".join(word() for _ in range(12)) for _ in range(8)) for _ in range(30)]
    near = clean[1].replace("\n", " ") + " more"
    texts = [*clean, clean[0], near, "too short", None, ""]
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, "ab"[i % 2], "en", t, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{out}/labels.parquet")
    return out


def test_stages_keep_clean_documents_and_drop_copies(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == [part.split()[0] for part in SCHEMA.split(", ")]
        kept[name] = sorted(r[0] for r in docs.select("doc_id").collect())
    assert kept["quality_rules"] == list(range(32))
    assert kept["near_copies"] == list(range(30))


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_encoding_keeps_several_segmentations(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 3")
    for row in corpus_pipeline.encode_pieces(spark, docs, folder).collect():
        assert len({tuple(s.ids) for s in row.segments}) == corpus_pipeline.segmentation.N_BEST
        assert row.ids == row.segments[0].ids
