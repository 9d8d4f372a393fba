"""Labelling, feature scaling and the churn model over the snapshot stores.

``labeled_training_clients`` stages the labelled clients once per run so
every later fit reads a file instead of recomputing the consolidation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import labeling, model as M, scaling as SC, snapshots as SN
from lapsewatch.plans.runs import RUN_DAY, SEED, Run, new_hash
from lapsewatch.plans.snapshots import consolidation_input, current_store

# Exponents of the fixed-parameter Box-Cox report.
DEFAULT_LAMBDAS = {"bounces": 0.5, "events": 0.0, "page_views": -1.0, "sessions": 0.25}


def label_consolidated(consolidated: DataFrame, session_days: DataFrame | None = None
                       ) -> tuple[DataFrame, float | None]:
    """Labelled clients and the threshold used.

    The threshold is the mean over clients of their mean recency, or, when
    ``session_days`` (client_id, session_dates) is given, the mean over
    clients of the average gap between their session days.
    """
    if session_days is None:
        summary = labeling.churn_threshold(consolidated.select("avgdays"))
    else:
        summary = labeling.gap_churn_threshold(session_days)
    threshold = labeling.scalar(summary, "threshold")
    return labeling.label_clients(consolidated, threshold), threshold


def labeled_training_clients(run: Run, tables: str, rule: str = "recency"
                             ) -> tuple[DataFrame, float | None]:
    """Consolidated, labelled training clients (``rule`` is ``recency`` or ``gap``)."""
    if rule not in ("recency", "gap"):
        raise ValueError(f"unknown threshold rule {rule!r}")
    consolidated = run.stage(
        SN.consolidate(consolidation_input(run.spark, tables, True), training=True),
        "consolidated")
    days = None
    if rule == "gap":
        store = current_store(run.spark, tables, "training_snapshots",
                              schemas.SNAPSHOT_KEY + ["session_dates"])
        days = SN.client_session_days(store)
    # Labels are a projection of the staged consolidation with one literal threshold.
    return label_consolidated(consolidated, days)


def labeled_clients(spark: SparkSession, tables: str, rule: str = "recency") -> DataFrame:
    """Consolidated training clients with churned = recency strictly above the threshold."""
    return labeled_training_clients(Run.start(spark, "labeled_clients"), tables, rule)[0]


def box_cox_lambda_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Maximum-likelihood exponent of each shifted count over the labelled clients."""
    labeled = labeled_clients(spark, tables)
    fitted = SC.box_cox_fit(SC.shifted(labeled, schemas.COUNT_FEATURES), schemas.COUNT_FEATURES)
    names = spark.createDataFrame([(c,) for c in schemas.COUNT_FEATURES], "feature string")
    return (names.join(fitted, "feature", "left")
            .select("feature", F.coalesce("lambda", F.lit(1.0)).alias("lambda"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def _consolidated_training(spark: SparkSession, tables: str) -> DataFrame:
    return SN.consolidate(consolidation_input(spark, tables, True), training=True)


def box_cox_transform(spark: SparkSession, tables: str, lambdas: dict | None = None) -> DataFrame:
    """Box-Cox of the shifted counts with fixed exponents."""
    lambdas = lambdas or DEFAULT_LAMBDAS
    return SC.box_cox_transform(_consolidated_training(spark, tables), lambdas) \
        .select("client_id", *schemas.COUNT_FEATURES)


def log_duration(spark: SparkSession, tables: str) -> DataFrame:
    """Log-scaled summed session duration per consolidated training client."""
    return SC.log_duration(_consolidated_training(spark, tables)).select("client_id", "session_duration")


def _imputed(spark: SparkSession, tables: str) -> DataFrame:
    run = Run.start(spark, "impute_zero_counts")
    transformed = run.stage(box_cox_transform(spark, tables), "transformed")
    return SC.impute_zeros(transformed, SC.impute_means(transformed, schemas.COUNT_FEATURES))


def impute_zero_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Fixed-exponent Box-Cox counts with zero and missing values set to the column mean."""
    return _imputed(spark, tables)


def l2_normalize_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each client's four imputed counts scaled to unit length."""
    return SC.l2_normalize(_imputed(spark, tables), schemas.COUNT_FEATURES)


def standardize_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Column z-scores (sample deviation) of the normalised counts."""
    normalized = l2_normalize_counts(spark, tables)
    return SC.standardize(normalized, SC.standard_stats(normalized, schemas.COUNT_FEATURES))


def scale_training(run: Run, labeled: DataFrame) -> tuple[DataFrame, SC.ScalingModel]:
    """Fit scaling on all labelled clients, save the parameters, stage the scaled rows."""
    scaling = SC.fit_scaling(labeled)
    scaling.save(run.spark, run.path("scaling"))
    scaled = SC.scaled_output(scaling.transform(labeled), ["client_id", "churned"])
    return run.stage(scaled, "scaled"), scaling


def scale_training_features(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled clients with scaling fitted on all of them and applied."""
    run = Run.start(spark, "scale_training_features")
    labeled, _ = labeled_training_clients(run, tables)
    return scale_training(run, labeled)[0]


def scale_prediction(run: Run, features: DataFrame) -> DataFrame:
    """Scale prediction clients with parameters fitted on the same input."""
    staged = run.stage(features, "prediction_features")
    scaling = SC.fit_scaling(staged)
    scaling.save(run.spark, run.path("prediction_scaling"))
    return SC.scaled_output(scaling.transform(staged), ["client_id"])


def scale_prediction_features(spark: SparkSession, tables: str) -> DataFrame:
    """Prediction clients' features scaled with parameters fitted on themselves."""
    run = Run.start(spark, "scale_prediction_features")
    feats = SN.feature_table(SN.consolidate(consolidation_input(spark, tables, False),
                                            training=False))
    return scale_prediction(run, feats)


def scale_with_saved(run: Run, features: DataFrame, saved: SC.ScalingModel, tolerance: float = 0.25) -> DataFrame:
    """Clients scaled with saved parameters, and how far parameters fitted on these clients would move them.

    ``refit_gap`` is the greatest difference between a client's four counts
    under either parameters, NULL when one of them is missing or NaN.
    ``agrees`` tells whether it is within ``tolerance``.
    """
    features = run.stage(features, "clients")
    # The features as they were travel along, so the second transform needs no join.
    scaled = saved.transform(features.withColumn("given", F.struct(*features.columns)))
    both = SC.fit_scaling(features).transform(
        scaled.select(F.struct(*schemas.MODEL_FEATURES).alias("saved"), "given.*"))
    known, gaps = F.lit(True), []
    for c in schemas.COUNT_FEATURES:
        gaps.append(F.abs(F.col(f"saved.{c}") - F.col(c)))
        known = known & gaps[-1].isNotNull() & ~F.isnan(gaps[-1])
    return (both.withColumn("refit_gap", F.when(known, F.greatest(*gaps)))
            .select("client_id", "saved.*", "refit_gap", (F.col("refit_gap") <= tolerance).alias("agrees")))


def labeled_clients_reused_scaling(spark: SparkSession, tables: str, tolerance: float = 0.25) -> DataFrame:
    """Prediction clients scaled with the parameters that the training run saved, next to the effect of refitting."""
    run = Run.start(spark, "labeled_clients_reused_scaling")
    scale_training(run, labeled_training_clients(run, tables)[0])
    feats = SN.feature_table(SN.consolidate(consolidation_input(spark, tables, False), training=False))
    return scale_with_saved(run, feats, SC.ScalingModel.load(spark, run.path("scaling")), tolerance)


def split_clients(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """Reproducible 64/16/20 train, validation and test assignment of labelled clients."""
    return M.split_clients(labeled_clients(spark, tables), seed)


def model_path(run: Run, day: str, unique_hash: str) -> str:
    """Where a training run's threshold, scaling and model live in the store."""
    return run.store_path("models", day, unique_hash)


def fit_on_split(run: Run, scaled: DataFrame, seed: int = SEED):
    """Split the scaled clients, fit on the train split; returns (model, mllib model, split rows)."""
    with_split = scaled.withColumn("split", M.split_column(seed))
    model, fitted = M.fit_churn_model(with_split.where(F.col("split") == "train"))
    return model, fitted, with_split


def _trained(spark: SparkSession, tables: str, job: str):
    run = Run.start(spark, job)
    labeled, threshold = labeled_training_clients(run, tables)
    scaled, _ = scale_training(run, labeled)
    model, fitted, with_split = fit_on_split(run, scaled)
    day, unique_hash = RUN_DAY.isoformat(), new_hash()
    path = model_path(run, day, unique_hash)
    M.save_model(spark, fitted, list(model.features), path)
    return run, model, with_split, path, threshold


def fit_churn_model(spark: SparkSession, tables: str) -> DataFrame:
    """Weights and intercept of the logistic churn model fitted on the train split."""
    _, model, _, _, _ = _trained(spark, tables, "fit_churn_model")
    return model.terms(spark)


def evaluate_model(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, accuracy and log loss of the fitted model on the validation and test splits."""
    _, model, with_split, _, _ = _trained(spark, tables, "evaluate_model")
    held_out = M.complete_rows(with_split.where(F.col("split") != "train"),
                               list(schemas.MODEL_FEATURES))
    scored = M.score(held_out, model, keep=["split", "churned"])
    return M.evaluate(scored)


def saved_model_and_clients(spark: SparkSession, tables: str, job: str) -> tuple[str, DataFrame]:
    """Where a model trained on the training snapshots is saved, and the scaled clients of the prediction snapshots."""
    run, _, _, path, _ = _trained(spark, tables, job)
    feats = SN.feature_table(SN.consolidate(consolidation_input(spark, tables, False),
                                            training=False))
    return path, run.stage(scale_prediction(run, feats), "scaled_prediction")


def score_clients(spark: SparkSession, tables: str) -> DataFrame:
    """Churn probability of every prediction client from the saved training model."""
    path, scaled = saved_model_and_clients(spark, tables, "score_clients")
    return M.score(scaled, M.load_model(spark, path))
