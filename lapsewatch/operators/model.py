"""Client split, logistic churn model, evaluation and scoring.

The model is one sigmoid unit over the eight scaled features, trained by
minimising the mean binary cross-entropy without regularisation. MLlib's
``LogisticRegression`` solves it with L-BFGS over the partitions
(tree-aggregated gradients), so no training row is collected. Scoring and
evaluation use the fitted coefficients as a column expression, which
keeps them inside generated JVM code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions import columns as C

# Saved weights of a model.
TERMS = "position int, term string, weight double"

SPLITS = (("train", 64), ("validation", 80), ("test", 100))


def split_column(seed: int = 42, key: str = "client_id") -> Column:
    """train / validation / test from a hash of the seed and the client id (64/16/20)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(100))
    expr = F.lit(SPLITS[-1][0])
    for name, upper in reversed(SPLITS[:-1]):
        expr = F.when(bucket < upper, F.lit(name)).otherwise(expr)
    return expr


def split_clients(df: DataFrame, seed: int = 42) -> DataFrame:
    """Each client's split; depends only on its id and the seed."""
    return df.select("client_id", split_column(seed).alias("split"))


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose ``cols`` are all finite numbers (no NULL, NaN or infinity)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.abs(F.col(c)) != F.lit(float("inf")))
    return df.where(cond)


class NotTrainable(ValueError):
    """The clients don't allow to fit or measure a model."""


@dataclass
class ChurnModel:
    """Fitted weights in model feature order and the intercept."""

    weights: list[float]
    intercept: float
    features: tuple[str, ...] = tuple(schemas.MODEL_FEATURES)

    def margin(self) -> Column:
        """``w . x + b`` over the model's features, in their saved order."""
        z = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.weights):
            z = z + F.col(name) * F.lit(float(w))
        return z

    def probability(self) -> Column:
        """Churn probability; NULL when any feature is NULL or not a finite number."""
        ok = F.lit(True)
        for name in self.features:
            x = F.col(name)
            ok = ok & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        return F.when(ok, C.sigmoid(self.margin()))

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [(f, float(w)) for f, w in zip(self.features, self.weights)]
        rows.append(("intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "term string, weight double")

    @classmethod
    def from_mllib(cls, model: LogisticRegressionModel,
                   features: tuple[str, ...] = tuple(schemas.MODEL_FEATURES)) -> "ChurnModel":
        return cls(weights=[float(w) for w in model.coefficients.toArray()],
                   intercept=float(model.intercept), features=tuple(features))


def fit_churn_model(train: DataFrame, label: str = "churned",
                    features: list[str] | None = None, max_iter: int = 1000,
                    tol: float = 1e-6) -> tuple[ChurnModel, LogisticRegressionModel]:
    """Unregularised logistic regression on the complete training rows.

    Raises :class:`NotTrainable` when there are no rows or only one class, and
    ``RuntimeError`` if the fit hasn't settled after ``max_iter`` iterations.
    """
    features = features or list(schemas.MODEL_FEATURES)
    rows = complete_rows(train, features + [label])
    stats = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.count(F.when(F.col(label) == 1.0, F.lit(1))).alias("pos")).first()
    if stats["n"] == 0:
        raise NotTrainable("no complete training rows")
    if stats["pos"] in (0, stats["n"]):
        raise NotTrainable("training rows hold a single class")
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(rows)
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=0.0,
                            elasticNetParam=0.0, maxIter=max_iter, tol=tol,
                            fitIntercept=True, standardization=True,
                            family="binomial", predictionCol="_class",
                            probabilityCol="_probability", rawPredictionCol="_raw")
    fitted = lr.fit(assembled)
    if fitted.summary.totalIterations >= max_iter:
        raise RuntimeError(f"the churn model didn't settle within {max_iter} iterations")
    return ChurnModel.from_mllib(fitted, tuple(features)), fitted


def score(df: DataFrame, model: ChurnModel, keep: list[str] | None = None) -> DataFrame:
    """``client_id`` (and ``keep``) with the churn probability as ``prediction``."""
    keep = keep if keep is not None else ["client_id"]
    return df.select(*keep, model.probability().alias("prediction"))


def log_loss(prediction: str, label: str) -> Column:
    """Cross-entropy of one row, with the probability clipped to [1e-7, 1 - 1e-7]."""
    q, y = F.least(F.greatest(F.col(prediction), F.lit(1e-7)), F.lit(1 - 1e-7)), F.col(label)
    return -(y * F.log(q) + (1 - y) * F.log(1 - q))


def evaluate(scored: DataFrame, label: str = "churned", by: str = "split") -> DataFrame:
    """Rows, accuracy (class 1 when p > 0.5) and clipped log loss per ``by`` group."""
    correct = F.when((F.col("prediction") > 0.5) == (F.col(label) == 1.0), F.lit(1.0)).otherwise(F.lit(0.0))
    return (scored.groupBy(by)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(correct).alias("accuracy"),
                 F.avg(log_loss("prediction", label)).alias("loss")))


def save_weights(spark: SparkSession, model: ChurnModel, path: str) -> None:
    """Save the weights in feature order, the intercept last, as a small table under ``path``."""
    terms = [*zip(model.features, model.weights), ("intercept", model.intercept)]
    spark.createDataFrame([(i, name, float(w)) for i, (name, w) in enumerate(terms)], TERMS) \
        .coalesce(1).write.mode("errorifexists").json(f"{path}/weights")


def save_model(spark: SparkSession, fitted: LogisticRegressionModel, features: list[str],
               path: str) -> None:
    """Save the MLlib model, and its weights as a table, under ``path``."""
    fitted.write().save(f"{path}/model")
    save_weights(spark, ChurnModel.from_mllib(fitted, tuple(features)), path)


def load_model(spark: SparkSession, path: str) -> ChurnModel:
    """Reload saved weights with the feature order they were trained on."""
    *terms, intercept = spark.read.schema(TERMS).json(f"{path}/weights").orderBy("position").collect()
    return ChurnModel([r["weight"] for r in terms], intercept["weight"], tuple(r["term"] for r in terms))
