"""The corpus pipeline from end to end, on a made-up corpus with planted cases."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from ledgerline.llm import packing

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, folder, documents, benchmark, labels):
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in documents], DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="corpus-")


def test_planted_documents_go_and_clean_ones_stay(spark, folder):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    item = prose(12)
    # "vilething" and "hateword" stand for toxic language.
    toxic = [(i, " ".join([prose(20), "vilething hateword", prose(5), "vilething hateword"])) for i in range(100, 160)]
    clean = [(i, prose(60)) for i in range(60)]
    near = [(200, clean[7][1] + " more"), (201, clean[8][1])]
    leaked = [(300, f"{prose(20)} {item} {prose(20)}")]
    write(spark, folder, clean + toxic + near + leaked + [(400, None), (401, "")], [(1, item)],
          [(i, 1, 0) for i, _ in clean[:30]] + [(i, 0, 1) for i, _ in toxic[:40]])
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert {i for i, _ in clean} <= packed
    assert not packed & {200, 201, 300}
    assert len(packed & {i for i, _ in toxic}) <= 3


def test_an_empty_corpus_gives_no_sequences(spark, folder):
    write(spark, folder, [], [], [])
    found = corpus_pipeline.run(spark, folder)
    assert found.columns[:5] == [field.split()[0] for field in packing.PIECES.split(", ")] and found.collect() == []
