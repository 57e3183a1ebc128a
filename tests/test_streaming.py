"""Streaming preparation over files landing in several rounds, with re-delivered lines and a restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from uptake.plans.prepare import prepare_features
from uptake.streaming.contacts import stream_prepare_contacts


def test_stream_prepare_survives_restart_and_redelivery(spark, sf001):
    contacts = pq.read_table(os.path.join(sf001, "campaign_contacts.parquet"))
    line = contacts["line_no"]
    cut1, cut2 = (int(v) for v in pc.quantile(line, q=[0.4, 0.7], interpolation="lower").to_pylist())
    first = contacts.filter(pc.less(line, cut1))
    second = contacts.filter(pc.and_(pc.greater_equal(line, cut1), pc.less(line, cut2)))
    third = pa.concat_tables([contacts.filter(pc.greater_equal(line, cut2)), first.slice(0, 25)])  # lines delivered again

    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    state = os.path.join(work, "state")

    pq.write_table(first, os.path.join(landing, "part-1.parquet"))
    pq.write_table(second, os.path.join(landing, "part-2.parquet"))
    partial = stream_prepare_contacts(spark, sf001, source=landing, folder=state, files_per_batch=1)
    seen = {r["line_no"] for r in partial.select("line_no").collect()}
    assert seen and max(seen) < cut2

    # A new run (restart) picks up only the newly landed file.
    pq.write_table(third, os.path.join(landing, "part-3.parquet"))
    streamed = stream_prepare_contacts(spark, sf001, source=landing, folder=state, files_per_batch=1)
    batch = prepare_features(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    assert streamed.select("line_no").distinct().count() == streamed.count()
