"""The corpus pipeline from end to end on a small folder of tables built here."""

import os
import random
import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_pipeline_keeps_clean_documents(spark):
    # Toxic words and personal data made up for this test.
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ra", "mo", "ti", "su", "ne") for b in ("lo", "ka", "vi", "den", "por")]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(300)]
    toxic = [i % 6 == 0 for i in range(300)]
    rows = [(i, t + " nastyword vileword" * 3 * bad, "en", len(t)) for i, (t, bad) in enumerate(zip(texts, toxic))]
    rows += [(1000 + i, texts[i * 6 + 1], "en", 1) for i in range(20)] + [(2000, " ".join(rng.choices(words, k=60)) + " jo.doe@mail.example.com", "en", 1), (2001, None, None, None)]
    root = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(os.path.join(root, "documents.parquet"))
    labels = [(i, int(bad)) for i, bad in enumerate(toxic)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, root).toPandas()
    assert set(pieces["doc_id"]) == {i for i, bad in enumerate(toxic) if not bad} | {2000, 2001}
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 4096
