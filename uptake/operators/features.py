"""Model feature preparation as MLlib pipeline stages.

Fitting learns, from the training rows only, a fill value per feature (the
exact median of a numeric feature, the commonest value of a categorical one,
ties to the smaller text) and the sorted levels of each categorical feature.
Fills and levels are bounded by the number of features and levels, so they
come back to the driver and are frozen into stages:

* a ``SQLTransformer`` that fills nulls with the learned literals,
* a ``StringIndexerModel`` with the learned levels in ascending order that
  sends unseen values to an extra index,
* a ``OneHotEncoderModel`` that drops that extra index, so unseen values get
  all-zero indicators and every learned level keeps its own indicator,
* a ``VectorAssembler``: numeric features first, then the indicators.

The stages save and load with the classifier as one ``PipelineModel``, so a
saved model always carries its own preparation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.operators.aggregates import stack_columns
from uptake.operators.quantiles import order_statistics
from uptake.sources.rules import collect_bounded

FEATURES = "features"
LEVEL_LIMIT = 10_000  # levels per categorical feature that one-hot encoding accepts


@dataclass(frozen=True)
class FeaturePlan:
    """What the preparation learned: fills, levels and the encoded feature names."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    numeric_fill: dict[str, float | None]
    text_fill: dict[str, str | None]
    levels: dict[str, tuple[str, ...]]

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for c in self.categorical:
            names += [f"{c}_{level}" for level in self.levels[c]]
        return names


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's non-null values; the midpoint of the middle pair for even counts."""
    if not columns:
        return {}
    stacked = stack_columns(df, columns, "double")
    counts = {r["column"]: r["n"] for r in stacked.groupBy("column").agg(F.count("value").alias("n")).collect()}
    wanted = {c: (n, {(n - 1) // 2, n // 2}) for c, n in counts.items() if n}
    stats = order_statistics(stacked, "value", wanted, by="column") if wanted else {}
    out: dict[str, float | None] = {}
    for c in columns:
        n = counts.get(c, 0)
        out[c] = (stats[(c, (n - 1) // 2)] + stats[(c, n // 2)]) / 2.0 if n else None
    return out


def commonest_values(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column, ties to the smaller text; None when all null."""
    if not columns:
        return {}
    pairs = stack_columns(df, columns).where(F.col("value").isNotNull())
    freq = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    best = freq.groupBy("column").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("a"), F.col("value").alias("b"))).alias("mode"))
    found = {r["column"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fill_expressions(plan_numeric: dict[str, float | None], plan_text: dict[str, str | None]) -> dict:
    out = {}
    for c, v in plan_numeric.items():
        out[c] = F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) if v is not None else F.col(c).cast("double")
    for c, v in plan_text.items():
        out[c] = F.coalesce(F.col(c), F.lit(v)) if v is not None else F.col(c)
    return out


def learned_levels(df: DataFrame, categorical: Sequence[str], text_fill: dict[str, str | None]) -> dict[str, tuple[str, ...]]:
    """Distinct filled values per categorical column, ascending by binary text."""
    if not categorical:
        return {}
    fills = fill_expressions({}, {c: text_fill.get(c) for c in categorical})
    filled = df.select(*[fills[c].alias(c) for c in categorical])
    pairs = stack_columns(filled, categorical).where(F.col("value").isNotNull()).distinct()
    rows = collect_bounded(pairs, LEVEL_LIMIT * max(1, len(categorical)), "categorical levels")
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    for r in rows:
        levels[r["column"]].append(r["value"])
    return {c: tuple(sorted(v, key=lambda s: s.encode("utf-8"))) for c, v in levels.items()}


def fit_feature_plan(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> FeaturePlan:
    """Learn fills and levels from the training rows ``df``."""
    medians = exact_medians(df, numeric)
    modes = commonest_values(df, categorical)
    levels = learned_levels(df, categorical, modes)
    return FeaturePlan(tuple(numeric), tuple(categorical), medians, modes, levels)


def fill_table(spark: SparkSession, plan: FeaturePlan) -> DataFrame:
    """The learned fills as a table: column, kind, numeric_fill, text_fill."""
    rows = [(c, "median", plan.numeric_fill[c], None) for c in plan.numeric]
    rows += [(c, "most_frequent", None, plan.text_fill[c]) for c in plan.categorical]
    return spark.createDataFrame(rows, "column string, kind string, numeric_fill double, text_fill string")


def level_table(spark: SparkSession, plan: FeaturePlan) -> DataFrame:
    rows = [(c, level, i) for c in plan.categorical for i, level in enumerate(plan.levels[c])]
    return spark.createDataFrame(rows, "column string, level string, index int")


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def filled_name(c: str) -> str:
    return f"{c}__filled"


def preparation_stages(plan: FeaturePlan, output: str = FEATURES) -> list:
    """Stages that turn prepared rows into the ``output`` vector; only the encoder is unfitted."""
    fills = []
    for c in plan.numeric:
        v = plan.numeric_fill[c]
        # A column with no training values has no fill; 0 keeps the vector defined.
        fill = repr(float(v)) + "D" if v is not None else "0.0D"
        fills.append(f"coalesce(CAST({_quoted(c)} AS DOUBLE), {fill}) AS {_quoted(filled_name(c))}")
    for c in plan.categorical:
        v = plan.text_fill[c]
        expr = f"coalesce({_quoted(c)}, {_sql_text(v)})" if v is not None else _quoted(c)
        fills.append(f"{expr} AS {_quoted(filled_name(c))}")
    stages: list = [SQLTransformer(statement=f"SELECT *, {', '.join(fills)} FROM __THIS__")]
    vector_inputs = [filled_name(c) for c in plan.numeric]
    if plan.categorical:
        indexed = [f"{c}__index" for c in plan.categorical]
        onehot = [f"{c}__onehot" for c in plan.categorical]
        # One indexer per column: a multi-column indexer pads shorter level lists with nulls.
        for c, out in zip(plan.categorical, indexed):
            stages.append(StringIndexerModel.from_labels(
                list(plan.levels[c]), inputCol=filled_name(c), outputCol=out, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=onehot, dropLast=True))
        vector_inputs += onehot
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol=output))
    return stages


def fit_preparation(df: DataFrame, plan: FeaturePlan, output: str = FEATURES) -> PipelineModel:
    """Freeze the plan into fitted stages. Only the encoder's category count is fitted here."""
    fitted = []
    current = df
    for stage in preparation_stages(plan, output):
        if isinstance(stage, Estimator):
            # The indexer's output metadata carries the category counts, so no rows are read.
            model = stage.fit(current.limit(0))
            fitted.append(model)
            current = model.transform(current)
        else:
            fitted.append(stage)
            current = stage.transform(current)
    return PipelineModel(fitted)


def matrix(prepared: DataFrame, model: PipelineModel, keep: Sequence[str], output: str = FEATURES) -> DataFrame:
    """``keep`` columns plus the feature vector as ``array<double>``."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(prepared)
    return out.select(*keep, vector_to_array(output).alias(output))
