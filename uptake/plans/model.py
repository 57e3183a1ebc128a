"""From the prepared table to validated splits, fitted models, metrics and scores.

The steps of the application, in order:

1. ``validate_prepared`` / ``checked_table`` - check the prepared table
   against feature_spec and release it only when every check passes.
2. ``holdout_split`` / ``train_val_test_split`` - exact seeded stratified
   splits (``uptake.operators.splits``). The checked rows are written once
   with their part as a partition column, so each later step reads only the
   part it needs (partition pruning) and no step re-joins rows to parts.
3. ``train_models`` - fit feature preparation and both classifiers on the
   train part, report validation metrics, save each model with its
   preparation as one MLlib ``PipelineModel``.
4. ``evaluate_model`` - reload a saved model, metrics on the test part.
5. ``score_remainder`` - reload the decision tree and score the unlabelled
   remainder.

Written tables and models go under the shared checkpoint root. Later steps
reuse them, in later sessions too, until an input file changes (``uptake.saved``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptake import presets as P
from uptake.operators import aggregates as A
from uptake.operators import bagging as B
from uptake.operators import metrics as M
from uptake.operators.features import (
    FEATURES,
    fill_table,
    fit_feature_plan,
    fit_preparation,
    level_table,
    matrix,
)
from uptake.operators.splits import stratified_split
from uptake.operators.trees import importance_table, segments
from uptake.operators.validation import all_passed, declared_columns, empty_like, validation_report
from uptake.plans.prepare import prepare_features, prepare_remainder, prepare_tables
from uptake.saved import SavedWork, input_version, write_table
from uptake.session import scratch_folder
from uptake.sources.rules import load_feature_spec

SPLIT = "split"
MODELS = ("decision_tree", "random_forest")
SCORE_KEYS = ("first_name", "last_name", "dob", "postcode")

#: Learned feature plans of this process, by session, input folder, state of the input and step.
_PLANS: dict[tuple[int, str, str, str], object] = {}


# ---------------------------------------------------------------- validation

def row_bounds(spark: SparkSession) -> tuple[int, int]:
    """Exclusive bounds of the prepared table's rows, from ``spark.uptake.minRows`` and ``spark.uptake.maxRows``."""
    return (int(spark.conf.get("spark.uptake.minRows", str(P.MIN_ROWS))), int(spark.conf.get("spark.uptake.maxRows", str(P.MAX_ROWS))))


def validate_prepared(spark: SparkSession, root: str, min_rows: int | None = None, max_rows: int | None = None) -> DataFrame:
    """One report row per check of the prepared table against feature_spec.

    Bounds that aren't given come from the session (see ``row_bounds``), so that
    every job that builds on the checked table uses the same ones.
    """
    low, high = row_bounds(spark)
    spec = load_feature_spec(spark, root)
    return validation_report(prepare_features(spark, root), spec.names(), spec.numeric, spec.categorical,
                             low if min_rows is None else min_rows, high if max_rows is None else max_rows)


def checked_path(spark: SparkSession, root: str) -> str | None:
    """Write the checked table when every check passes; its path, or None when a check failed."""
    saved = SavedWork(spark, root)
    step = "checked-{}-{}".format(*row_bounds(spark))
    found = saved.find(step)
    if found is not None:
        return found["path"]
    if not all_passed(validate_prepared(spark, root)):
        return None
    prepared = prepare_features(spark, root)
    columns = declared_columns(prepared, [P.KEY], load_feature_spec(spark, root).names())
    return saved.keep(step, {"path": write_table(prepared.select(*columns), "checked")})["path"]


def checked_table(spark: SparkSession, root: str) -> DataFrame:
    """The prepared rows with the declared columns, or no rows when a check failed."""
    path = checked_path(spark, root)
    if path is None:
        spec = load_feature_spec(spark, root)
        prepared = prepare_features(spark, root)
        return empty_like(prepared, declared_columns(prepared, [P.KEY], spec.names()))
    return spark.read.parquet(path)


def prepared_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column of the prepared table, ``line_no`` included."""
    return A.null_counts(prepare_features(spark, root))


# ---------------------------------------------------------------- splits

def assign_parts(checked: DataFrame) -> DataFrame:
    """Add ``split``: test as in the holdout, then train/validation within the rest.

    The second split reads its rows several times, so the first one is written rather than made again each time.
    """
    keys, strata = [P.KEY], [P.LABEL]
    first = stratified_split(checked, keys, strata, P.TEST_SIZE, P.SEED, name="_outer")
    first = checked.sparkSession.read.schema(first.schema).parquet(write_table(first, "holdout-parts"))
    second = stratified_split(first.where(F.col("_outer") == "train"), keys, strata, P.VALIDATION_SIZE, P.SEED,
                              salt="validation", name=SPLIT, parts=("train", "validation"))
    test = first.where(F.col("_outer") == "test").withColumn(SPLIT, F.lit("test"))
    return second.unionByName(test).drop("_outer")


def split_path(spark: SparkSession, root: str) -> str:
    """The checked rows with their part, written partitioned by part."""
    checked = checked_path(spark, root)
    if checked is None:
        raise ValueError("the prepared table failed its checks (see validate_prepared), so there is nothing to split")
    saved = SavedWork(spark, root)
    found = saved.find("splits")
    return (found or saved.keep("splits", {"path": write_table(assign_parts(spark.read.parquet(checked)), "splits", SPLIT)}))["path"]


def parts(spark: SparkSession, root: str, *names: str) -> DataFrame:
    """Checked rows of the named parts (train, validation, test), with the ``split`` column."""
    table = spark.read.parquet(split_path(spark, root))
    return table.where(F.col(SPLIT).isin(*names)) if names else table


def train_val_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Each checked row's part: train, validation or test."""
    return parts(spark, root).select(P.KEY, P.LABEL, SPLIT)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Each checked row's holdout part: test, or train (train and validation of the nested split); both tables written."""
    table = parts(spark, root).withColumn(SPLIT, F.when(F.col(SPLIT) == "test", "test").otherwise("train"))
    return spark.read.parquet(write_table(table, "holdout", SPLIT)).select(P.KEY, P.LABEL, SPLIT)


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Unstratified seeded holdout: exactly ceil(0.2 n) test rows; train and test tables written."""
    checked = checked_table(spark, root).select(P.KEY, P.LABEL)
    path = write_table(stratified_split(checked, [P.KEY], [], P.TEST_SIZE, P.SEED), "random_split", SPLIT)
    return spark.read.parquet(path).select(P.KEY, P.LABEL, SPLIT)


def split_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and class share per part and label value."""
    per = train_val_test_split(spark, root).groupBy(SPLIT, P.LABEL).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(SPLIT))
    return per.select(SPLIT, P.LABEL, "rows", (F.col("rows") / total).cast("double").alias("share"))


# ---------------------------------------------------------------- features

def feature_roles(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    spec = load_feature_spec(spark, root)
    return spec.numeric, spec.categorical


def _plan(spark: SparkSession, root: str, training: DataFrame, step: str):
    key = (id(spark), root, input_version(spark, root), step)
    if key not in _PLANS:
        _PLANS[key] = fit_feature_plan(training, *feature_roles(spark, root))
    return _PLANS[key]


def fitted_imputation_values(spark: SparkSession, root: str) -> DataFrame:
    """Fill values learned from the checked table: exact medians and commonest values."""
    return fill_table(spark, _plan(spark, root, checked_table(spark, root), "plan_checked"))


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Learned one-hot levels per categorical feature, in indicator order."""
    return level_table(spark, _plan(spark, root, checked_table(spark, root), "plan_checked"))


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per checked row: label and the numeric feature list (filled numerics, then indicators)."""
    checked = checked_table(spark, root)
    plan = _plan(spark, root, checked, "plan_checked")
    prep = fit_preparation(checked, plan)
    return matrix(checked.withColumn("label", F.col(P.LABEL).cast("int")), prep, [P.KEY, "label"])


# ---------------------------------------------------------------- models

def tree_estimator() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol="_label", seed=P.SEED, leafCol="_leaf",
                                  **P.TREE_PARAMS, **P.TREE_TRAINING)


def forest_estimator() -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol="_label", seed=P.SEED,
                                  numTrees=P.FOREST_TREES, featureSubsetStrategy=P.FOREST_FEATURE_SHARE,
                                  bootstrap=True, subsamplingRate=1.0, **P.TREE_PARAMS, **P.TREE_TRAINING)


def fit_model(training: DataFrame, plan, estimator) -> PipelineModel:
    """Preparation stages plus the classifier fitted on the prepared training rows."""
    prep = fit_preparation(training, plan)
    prepared = prep.transform(training.withColumn("_label", F.col(P.LABEL).cast("double")))
    rows = prepared.select(FEATURES, "_label").cache()
    classifier = estimator.fit(rows)
    rows.unpersist()
    return PipelineModel(list(prep.stages) + [classifier])


def predict(model: PipelineModel, rows: DataFrame, keep: Iterable[str]) -> DataFrame:
    """``keep`` columns plus probability (positive class) and predict = probability above 0.5."""
    out = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return out.select(*keep, p1.alias("probability"), F.when(p1 > 0.5, 1).otherwise(0).alias("predict"))


def encoded_features(model: PipelineModel) -> list[tuple[str, str]]:
    """Source column and name of each encoded feature of a fitted pipeline: numeric columns, then column_level per indicator."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    levels = {
        s.getInputCol().removesuffix("__filled"): s.labelsArray[0]
        for s in model.stages if isinstance(s, StringIndexerModel)
    }
    found = []
    for col in assembler.getInputCols():
        if col.endswith("__filled"):
            found.append((col.removesuffix("__filled"),) * 2)
        else:
            base = col.removesuffix("__onehot")
            found += [(base, f"{base}_{level}") for level in levels.get(base, [])]
    return found


def feature_names(model: PipelineModel) -> list[str]:
    """Encoded feature names of a fitted pipeline."""
    return [name for _, name in encoded_features(model)]


def train(spark: SparkSession, root: str, name: str = "decision_tree", any_version: bool = False) -> dict:
    """Where a saved model lies and the salary cap it was trained with; fits and saves it when there is none.

    Its validation metrics, importances, segments and an input example lie beside it.
    With ``any_version`` a model of earlier input counts as well.
    """
    saved = SavedWork(spark, root)
    found = saved.find(name, any_version)
    if found is not None:
        return found
    training, validation = parts(spark, root, "train"), parts(spark, root, "validation")
    model = fit_model(training, _plan(spark, root, training, "plan_train"), tree_estimator() if name == "decision_tree" else forest_estimator())
    path = scratch_folder(spark, name)
    model.write().save(path)
    M.binary_metrics(predict(model, validation, [P.LABEL]), P.LABEL, "predict").write.parquet(f"{path}_metrics")
    names = feature_names(model)
    importance_table(spark, name, model.stages[-1].featureImportances, names).write.parquet(f"{path}_importances")
    if name == "decision_tree":
        segments(spark, model.stages[-1].toDebugString, names, model.transform(training), "_leaf", P.LABEL) \
            .write.parquet(f"{path}_segments")
    validation.orderBy(P.KEY).limit(2).drop(SPLIT).write.parquet(f"{path}_input_example")
    return saved.keep(name, {"path": path, "salary_cap": prepare_tables(spark, root).salary_cap, "splits": split_path(spark, root)})


def train_models(spark: SparkSession, root: str) -> DataFrame:
    """Validation rows and accuracy, precision, recall, F2 of each fitted model."""
    tree, forest = (spark.read.parquet(f"{train(spark, root, name)['path']}_metrics").select(
        F.lit(name).alias("model"), F.col("rows").alias("validation_rows"), "accuracy", "precision", "recall", "f2")
        for name in MODELS)
    return tree.unionByName(forest)


def load_model(spark: SparkSession, root: str, name: str = "decision_tree") -> PipelineModel:
    """Load a model saved by training; trains first when none is saved for the input as it is now."""
    return PipelineModel.load(train(spark, root, name)["path"])


def evaluate_model(spark: SparkSession, root: str, name: str = "decision_tree") -> DataFrame:
    """Test-part metrics of a saved model, written and read back."""
    scored = predict(load_model(spark, root, name), parts(spark, root, "test"), [P.LABEL])
    metrics = M.binary_metrics(scored, P.LABEL, "predict").select(
        F.lit(name).alias("model"), F.col("rows").alias("test_rows"), "accuracy", "precision", "recall", "f1", "f2")
    return spark.read.parquet(write_table(metrics, "test_metrics"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The decision tree's confusion cells on the test part."""
    scored = predict(load_model(spark, root), parts(spark, root, "test"), [P.LABEL])
    return M.confusion_matrix(scored, P.LABEL, "predict")


def rule_predict(df: DataFrame) -> DataFrame:
    return df.withColumn("predict", F.when(F.col("interested_insurance") == "Yes", 1).otherwise(0))


def rule_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The insurance-interest flag scored as a prediction over all labelled prepared rows."""
    scored = rule_predict(prepare_features(spark, root))
    return M.binary_metrics(scored, P.LABEL, "predict").select(
        "rows", "tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "f2")


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Rule, tree and forest on the validation part; the best F2 is chosen, ties to the earlier one."""
    validation = parts(spark, root, "validation")
    tables = [M.binary_metrics(rule_predict(validation), P.LABEL, "predict").select(F.lit("rule").alias("candidate"), "*")]
    for name in MODELS:
        scored = predict(load_model(spark, root, name), validation, [P.LABEL])
        tables.append(M.binary_metrics(scored, P.LABEL, "predict").select(F.lit(name).alias("candidate"), "*"))
    table = tables[0].unionByName(tables[1]).unionByName(tables[2]).withColumn(
        "_order", F.when(F.col("candidate") == "rule", 0).when(F.col("candidate") == MODELS[0], 1).otherwise(2))
    best = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("f2"), "_order"))
    return table.select("candidate", "rows", "accuracy", "precision", "recall", "f1", "f2",
                        (best == 1).alias("chosen"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of each encoded feature in both saved models."""
    tables = [spark.read.parquet(f"{train(spark, root, name)['path']}_importances") for name in MODELS]
    return tables[0].unionByName(tables[1])


def tree_segments(spark: SparkSession, root: str) -> DataFrame:
    """Leaves of the saved tree as customer segments with their training rows and positive rate."""
    return spark.read.parquet(f"{train(spark, root)['path']}_segments")


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return predict(model, rows, [P.KEY, *SCORE_KEYS]).drop("probability")


def score_remainder(spark: SparkSession, root: str) -> DataFrame:
    """Keys and the saved decision tree's 0/1 class for every unlabelled joined line."""
    scored = score_rows(load_model(spark, root), prepare_remainder(spark, root))
    return spark.read.parquet(write_table(scored, "predictions"))


def threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """What each cut-off on the saved tree's probability selects on the validation part; the best F2 is chosen.

    There are as many cut-offs as the tree has different leaves, so ordering them needs one small task.
    """
    scored = predict(load_model(spark, root), parts(spark, root, "validation"), [P.LABEL])
    steps = scored.groupBy(F.col("probability").alias("threshold")).agg(F.count("*").alias("n"), F.sum(P.LABEL).alias("p"))
    every = Window.partitionBy(F.lit(0))
    above = every.orderBy(F.desc("threshold"))
    counts = steps.select("threshold", F.sum("n").over(above).alias("selected"), F.sum("p").over(above).cast("long").alias("hits"),
                          F.sum("n").over(every).alias("rows"), F.sum("p").over(every).alias("positives"))

    def ratio(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")

    selected, hits, positives = F.col("selected"), F.col("hits"), F.col("positives")
    curve = counts.select(
        "threshold", "selected", "hits", ratio(hits, selected).alias("precision"), ratio(hits, positives).alias("recall"),
        ratio(selected - hits, F.col("rows") - positives).alias("false_positive_rate"),
        ratio(5 * hits, 4 * positives + selected).alias("f2"))
    best = F.row_number().over(every.orderBy(F.desc("f2"), F.desc("threshold")))
    return curve.withColumn("chosen", best == 1)


def resume_from_saved(spark: SparkSession, root: str, steps: Iterable[str] = ("test_model", "inference"),
                      model: str | None = None, table: str | None = None) -> DataFrame:
    """Evaluate and score with saved work only; returns the written predictions, or the metrics if only those are wanted.

    ``model`` and ``table`` are paths, by default those of the saved tree and the checked
    table. A full run comes first when nothing is saved yet. Any table with the
    declared keys and features can be scored; a missing one is an error that names it.
    """
    saved, checked = SavedWork(spark, root), "checked-{}-{}".format(*row_bounds(spark))
    if any(saved.find(step, any_version=True) is None for step in ("decision_tree", checked)):
        run_application(spark, root)
        if saved.find("decision_tree", any_version=True) is None:
            raise ValueError("the prepared table failed its checks (see validate_prepared), so no model is saved")
    loaded = PipelineModel.load(model or saved.find("decision_tree", any_version=True)["path"])
    metrics = None
    if "test_model" in steps:
        # The test rows of the split that the saved tree was trained on, whatever was split since.
        test = spark.read.parquet(saved.find("decision_tree", any_version=True)["splits"]).where(F.col(SPLIT) == "test")
        found = M.binary_metrics(predict(loaded, test, [P.LABEL]), P.LABEL, "predict")
        metrics = spark.read.parquet(write_table(found.select("accuracy", "precision", "recall", "f1", "f2"), "test_metrics"))
    if "inference" not in steps:
        return metrics
    rows = spark.read.parquet(table or saved.find(checked, any_version=True)["path"])
    numeric, categorical = feature_roles(spark, root)
    needed = [P.KEY, *SCORE_KEYS, *numeric, *categorical]
    if missing := [c for c in needed if c not in rows.columns]:
        raise ValueError(f"the table to score lacks {', '.join(missing)}")
    return spark.read.parquet(write_table(score_rows(loaded, rows.select(*needed)), "predictions"))


# ---------------------------------------------------------------- fits on train + validation

def _fit_full(spark: SparkSession, root: str, name: str) -> DataFrame:
    training = parts(spark, root, "train", "validation")
    plan = _plan(spark, root, training, "plan_train_validation")
    estimator = tree_estimator() if name == "decision_tree" else forest_estimator()
    model = fit_model(training, plan, estimator)
    return predict(model, parts(spark, root, "test"), [P.KEY, P.LABEL])


def fit_decision_tree(spark: SparkSession, root: str) -> DataFrame:
    """The configured tree fitted on train and validation parts; test-part probability and class."""
    return _fit_full(spark, root, "decision_tree")


def out_of_bag_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each train-and-validation row judged only by the trees whose bag left it out.

    The forest is the configured 100-tree forest grown with explicit,
    reproducible bootstrap weights (see ``operators/bagging.py``), on the
    same rows, features and tree settings as ``fit_random_forest``.
    """
    training = parts(spark, root, "train", "validation")
    plan = _plan(spark, root, training, "plan_train_validation")
    prep = fit_preparation(training, plan)
    prepared = (prep.transform(training.withColumn("_label", F.col(P.LABEL).cast("double")))
                .select(P.KEY, FEATURES, "_label").checkpoint(eager=True))
    models = B.fit_bagged_trees(prepared, FEATURES, "_label", [P.KEY], P.FOREST_TREES, P.SEED, P.TREE_PARAMS,
                                P.FOREST_FEATURE_SHARE, training=P.TREE_TRAINING)
    return B.out_of_bag_accuracy(prepared, models, FEATURES, "_label", [P.KEY], P.SEED)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """The configured 100-tree forest fitted on train and validation parts; test-part probability and class."""
    return _fit_full(spark, root, "random_forest")


# ---------------------------------------------------------------- application

STEPS = ("prepare", "validate", "split", "train", "evaluate", "score")


def run_application(spark: SparkSession, root: str, steps: Iterable[str] | None = None) -> DataFrame | None:
    """Run the named steps in application order; unknown names are ignored.

    Returns the predictions, or None when validation fails (nothing after it runs).
    """
    wanted = set(STEPS if steps is None else steps)
    if "prepare" in wanted:
        prepare_tables(spark, root)
    if "validate" in wanted and checked_path(spark, root) is None:
        return None
    if "split" in wanted:
        split_path(spark, root)
    if "train" in wanted:
        train_models(spark, root)
    if "evaluate" in wanted:
        evaluate_model(spark, root)
    if "score" in wanted:
        return score_remainder(spark, root)
    return None


def score_campaign(spark: SparkSession, root: str) -> DataFrame:
    """The whole application; its predictions (no rows when validation fails)."""
    scored = run_application(spark, root)
    if scored is None:
        return spark.createDataFrame([], "line_no bigint, first_name string, last_name string, dob string, "
                                         "postcode string, predict int")
    return scored
