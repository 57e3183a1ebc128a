"""uptake: campaign-response analytics on Spark.

Profiles and aligns the raw campaign and mortgage exports, cleans and derives
model features, validates the prepared table, makes exact seeded splits,
trains and explains tree classifiers with MLlib, evaluates them and scores
new contacts in batch or as a stream.

Layers:

* ``uptake.functions`` - ``Column`` expressions (text parsing, recodes, flags).
* ``uptake.operators`` - ``DataFrame`` operators (aggregates, exact quantiles,
  ordinals, splits, validation, metrics, profiles, fitted ML stages).
* ``uptake.sources`` - table schemas, rule tables, CSV and Parquet edges.
* ``uptake.plans`` - the jobs built from those pieces, each a function of
  ``(spark, root)`` where ``root`` is the folder holding the input tables.
* ``uptake.streaming`` - Structured Streaming variants of preparation and scoring.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
