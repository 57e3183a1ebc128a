"""Saved steps: found again while the input is unchanged, made anew when it changes."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from uptake.plans import model, prepare, response
from uptake.saved import SavedWork
from uptake.session import checkpoint_root
from uptake.streaming.contacts import stream_prepare_contacts


def copy_of(folder: str) -> str:
    root = tempfile.mkdtemp(prefix="saved-test-")
    for name in ("campaign_contacts", "mortgage_holders", "education_levels", "recode_rules", "feature_spec"):
        shutil.copyfile(os.path.join(folder, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    return root


def test_work_lies_in_the_configured_folder(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")


def test_changed_input_is_prepared_again(spark, sf001):
    root = copy_of(sf001)
    path = os.path.join(root, "campaign_contacts.parquet")
    contacts = pq.read_table(path)
    pq.write_table(contacts.slice(0, contacts.num_rows // 2), path)
    half = prepare.prepare_features(spark, root).count()
    pq.write_table(contacts, path)
    assert prepare.prepare_features(spark, root).count() > half
    assert prepare.prepare_tables(spark, root) == prepare.prepare_tables(spark, root)


def test_export_in_part_files_streams_like_the_batch(spark, sf001):
    root = copy_of(sf001)
    contacts = pq.read_table(os.path.join(sf001, "campaign_contacts.parquet"))
    parts = os.path.join(root, "campaign_contacts.parquet")
    os.remove(parts)
    os.makedirs(parts)
    cut = contacts.num_rows // 3
    pq.write_table(contacts.slice(0, cut), os.path.join(parts, "part-0.parquet"))
    pq.write_table(contacts.slice(cut), os.path.join(parts, "part-1.parquet"))
    streamed, batch = stream_prepare_contacts(spark, root), prepare.prepare_features(spark, root)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_late_steps_use_the_saved_model(spark, sf001):
    first = model.train(spark, sf001)
    metrics = model.evaluate_model(spark, sf001).first()
    assert model.train(spark, sf001) == first
    assert SavedWork(spark, sf001).find("decision_tree") == first
    test = model.resume_from_saved(spark, sf001, steps=["test_model"]).first()
    assert [test[c] for c in ("accuracy", "recall", "f2")] == [metrics[c] for c in ("accuracy", "recall", "f2")]
    table = os.path.join(checkpoint_root(spark), "without-age")
    prepare.prepare_remainder(spark, sf001).drop("age").write.mode("overwrite").parquet(table)
    with pytest.raises(ValueError, match="age"):
        model.resume_from_saved(spark, sf001, table=table)
    remainder = model.resume_from_saved(spark, sf001, table=prepare.prepare_tables(spark, sf001).remainder)
    assert remainder.exceptAll(model.score_remainder(spark, sf001)).count() == 0


def test_threshold_curve_against_counts(spark, sf001):
    rows = model.predict(model.load_model(spark, sf001), model.parts(spark, sf001, "validation"), ["created_account"]).collect()
    curve = model.threshold_curve(spark, sf001).collect()
    assert {r["threshold"] for r in curve} == {r["probability"] for r in rows}
    for point in curve:
        selected = [r["created_account"] for r in rows if r["probability"] >= point["threshold"]]
        assert (point["selected"], point["hits"]) == (len(selected), sum(selected))
    best = max(curve, key=lambda r: (r["f2"], r["threshold"]))
    assert [r["threshold"] for r in curve if r["chosen"]] == [best["threshold"]]


def test_segments_add_up(spark):
    rows = spark.createDataFrame([("a", "x", 1), ("a", "y", 0), ("b", "x", 0), (None, "x", 1)], "k string, l string, t int")
    found = {(r["k"], r["l"]): r for r in response.segment_report(rows, ["k", "l"], "t").collect()}
    assert len(found) == 4 + 3 + 2 + 1
    assert (found["all", "all"]["contacted"], found["all", "all"]["accounts"], found["all", "all"]["lift"]) == (4, 2, 1.0)
    assert found["all", "x"]["rate"] == pytest.approx(2 / 3) and found[None, "all"]["lift"] == 2.0
    assert response.segment_report(rows.where("t > 1"), ["k", "l"], "t").count() == 0
