"""Feature scaling: shifted Box-Cox on the counts, imputation, row and column scaling.

The four count features go through, in order: ``x + 1``; a Box-Cox power
transform with a maximum-likelihood exponent per feature; replacement of
zero or missing values by the column mean of the others; L2 normalisation
of each client's four values; and a per-column z-score with the sample
standard deviation. Session duration becomes ``ln(1 + x)``; device flags
pass through.

Every fitted parameter is a handful of numbers per feature, produced by
one distributed aggregation each; applying them is plain column
arithmetic. The exponent search runs over a histogram of distinct values
(counts repeat heavily), crossed with a fixed grid of candidate exponents
by a generator expression, so its cost is bounded by distinct values, not
clients.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions import columns as C

# Candidate Box-Cox exponents: -5 to 5 in steps of 0.01, then steps of
# 0.0001 within one coarse step of the best coarse exponent.
LAMBDA_MIN, LAMBDA_MAX, LAMBDA_STEPS_PER_UNIT = -5, 5, 100
FINE_STEPS_PER_COARSE_STEP = 100


def finite(c) -> "F.Column":
    """Neither NULL, NaN nor infinite."""
    x = F.col(c) if isinstance(c, str) else c
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def shifted(df: DataFrame, cols: list[str]) -> DataFrame:
    """The counts plus one, so the power transform gets positive input."""
    return df.withColumns({c: (F.col(c) + 1).cast("double") for c in cols})


def _value_histogram(df: DataFrame, cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """(feature, x, w) counts of finite positive values, and per-feature n, mean ln x, constancy."""
    long = (df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                for c in cols])).alias("v"))
            .select("v.feature", "v.x")
            .where(finite("x") & (F.col("x") > 0)))
    hist = long.groupBy("feature", "x").agg(F.count(F.lit(1)).cast("double").alias("w"))
    geo = hist.groupBy("feature").agg(
        F.sum("w").alias("n"), (F.sum(F.col("w") * F.log("x")) / F.sum("w")).alias("log_g"),
        (F.min("x") == F.max("x")).alias("constant"))
    return hist, geo


def _best_lambda(hist: DataFrame, geo: DataFrame, steps, lam_of_step) -> DataFrame:
    """Per feature, the candidate exponent with the largest likelihood.

    ``steps`` generates integer grid steps per histogram row and
    ``lam_of_step`` maps a step column (and the feature) to an exponent.
    """
    scaled_log = F.log("x") - F.col("log_g")
    z = F.when(F.col("lam") == 0, scaled_log).otherwise((F.exp(F.col("lam") * scaled_log) - 1) / F.col("lam"))
    # geo has one row per feature, so it joins as a broadcast hash table.
    per_lambda = (hist.join(F.broadcast(geo), "feature")
                  .select("feature", "w", "n", "log_g", "constant", "x", steps.alias("k"))
                  .withColumn("lam", lam_of_step(F.col("k")))
                  .select("feature", "lam", "w", "n", "log_g", "constant", z.alias("z"))
                  .groupBy("feature", "lam")
                  .agg(F.first("n").alias("n"), F.first("log_g").alias("log_g"),
                       F.first("constant").alias("constant"),
                       (F.sum(F.col("w") * F.col("z")) / F.first("n")).alias("m1"),
                       (F.sum(F.col("w") * F.col("z") * F.col("z")) / F.first("n")).alias("m2")))
    var = F.col("m2") - F.col("m1") * F.col("m1")
    loglik = -F.col("n") * F.col("log_g") - F.col("n") / 2 * F.log(var)
    scored = per_lambda.select("feature", "lam", "n", "constant", var.alias("var"), loglik.alias("L"))
    best = (scored.groupBy("feature")
            .agg(F.first("n").alias("n"), F.first("constant").alias("constant"),
                 F.max_by("lam", F.when((F.col("var") > 0) & finite("L"), F.col("L"))).alias("lam")))
    return best.select("feature",
                       F.when(~F.col("constant") & F.col("lam").isNotNull(), F.col("lam"))
                       .otherwise(F.lit(1.0)).alias("lambda"),
                       F.col("n").cast("bigint").alias("n"))


def fit_box_cox(df: DataFrame, cols: list[str] | None = None) -> dict[str, tuple[float, int]]:
    """Maximum-likelihood Box-Cox exponent and value count per column of positive values.

    For a column with ``n`` positive values ``x`` and geometric mean ``g``
    the profile log-likelihood is ``L = -n ln g - n/2 ln var(z)`` with
    ``z = ((x/g)^lam - 1)/lam`` (``ln(x/g)`` at 0) and population variance;
    scaling by ``g`` centres z near 0 and keeps large values well
    conditioned. A coarse pass over [-5, 5] in steps of 0.01 is followed by
    a fine pass in steps of 0.0001 around each feature's best point; both
    read one persisted histogram of distinct values. Only finite positive
    values take part (NULL, NaN and infinities are left out). A column
    whose values are all equal gets ``lambda = 1``; a column without values
    is absent.
    """
    cols = cols or schemas.COUNT_FEATURES
    hist, geo = _value_histogram(df, cols)
    hist = hist.persist()
    try:
        coarse_steps = F.explode(F.sequence(F.lit(LAMBDA_MIN * LAMBDA_STEPS_PER_UNIT),
                                            F.lit(LAMBDA_MAX * LAMBDA_STEPS_PER_UNIT)))
        coarse = {r["feature"]: r["lambda"] for r in _best_lambda(
            hist, geo, coarse_steps, lambda k: k / F.lit(float(LAMBDA_STEPS_PER_UNIT))).collect()}
        if not coarse:
            return {}
        center = F.lit(None).cast("double")
        for feature, lam in coarse.items():
            center = F.when(F.col("feature") == feature, F.lit(float(lam))).otherwise(center)
        fine = FINE_STEPS_PER_COARSE_STEP
        fine_steps = F.explode(F.sequence(F.lit(-fine), F.lit(fine)))

        def fine_lambda(k):
            lam = F.round(center + k / F.lit(float(LAMBDA_STEPS_PER_UNIT * fine)), 6)
            return F.least(F.greatest(lam, F.lit(float(LAMBDA_MIN))), F.lit(float(LAMBDA_MAX)))
        rows = _best_lambda(hist, geo, fine_steps, fine_lambda).collect()
        return {r["feature"]: (float(r["lambda"]), int(r["n"])) for r in rows}
    finally:
        hist.unpersist()


def box_cox_fit(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """:func:`fit_box_cox` as a table ``feature, lambda, n`` (one row per fitted feature)."""
    fitted = fit_box_cox(df, cols)
    return df.sparkSession.createDataFrame(
        [(f, lam, n) for f, (lam, n) in fitted.items()], "feature string, lambda double, n bigint")


def box_cox_transform(df: DataFrame, lambdas: dict[str, float]) -> DataFrame:
    """Box-Cox of ``value + 1`` for each column in ``lambdas``; NULL unless it is positive."""
    return df.withColumns({c: C.box_cox(F.col(c) + 1, lam) for c, lam in lambdas.items()})


def log_duration(df: DataFrame, col: str = "session_duration") -> DataFrame:
    """``ln(1 + duration)``; NULL when the duration is NULL or not above -1."""
    x = F.col(col).cast("double")
    return df.withColumn(col, F.when(x > -1, F.log1p(x)))


def _missing(c: str):
    return F.col(c).isNull() | (F.col(c) == 0.0)


def impute_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Per column, the mean of finite values other than 0 (one aggregation)."""
    row = df.agg(*[F.avg(F.when(~_missing(c) & finite(c), F.col(c))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_zeros(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Replace 0.0 and NULL by the column's mean; a column without a mean is unchanged."""
    return df.withColumns({
        c: F.col(c) if m is None else
        F.when(_missing(c), F.lit(float(m))).otherwise(F.col(c))
        for c, m in means.items()})


def l2_normalize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Divide each row's values by their Euclidean norm; zero rows stay zero, a NULL nulls the row."""
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in cols[1:]), F.col(cols[0]) * F.col(cols[0])))
    return df.withColumns({
        c: F.when(norm.isNull(), F.lit(None).cast("double"))
        .when(norm == 0, F.col(c)).otherwise(F.col(c) / norm)
        for c in cols})


def standard_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Per column mean and sample standard deviation over finite values."""
    row = df.agg(*[F.avg(F.when(finite(c), F.col(c))).alias(f"m_{c}") for c in cols],
                 *[F.stddev_samp(F.when(finite(c), F.col(c))).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Column z-scores; a column with deviation 0 or a single value becomes 0 (NULL stays)."""
    out = {}
    for c, (m, s) in stats.items():
        if m is None:
            out[c] = F.col(c)
        elif s is None or not math.isfinite(s) or s == 0:
            out[c] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[c] = (F.col(c) - F.lit(float(m))) / F.lit(float(s))
    return df.withColumns(out)


@dataclass
class ScalingModel:
    """Fitted scaling parameters for the four count features."""

    lambdas: dict[str, float]
    impute: dict[str, float | None]
    stats: dict[str, tuple[float | None, float | None]]
    impute_zeros: bool = True
    counts: list[str] = field(default_factory=lambda: list(schemas.COUNT_FEATURES))

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted transforms; other columns pass through."""
        out = box_cox_transform(df, self.lambdas)
        if self.impute_zeros:
            out = impute_zeros(out, self.impute)
        out = l2_normalize(out, self.counts)
        out = standardize(out, self.stats)
        return log_duration(out)

    def to_json(self) -> str:
        return json.dumps({"lambdas": self.lambdas, "impute": self.impute,
                           "stats": {c: list(v) for c, v in self.stats.items()},
                           "impute_zeros": self.impute_zeros, "counts": self.counts})

    @classmethod
    def from_json(cls, text: str) -> "ScalingModel":
        d = json.loads(text)
        return cls(lambdas=d["lambdas"], impute=d["impute"],
                   stats={c: tuple(v) for c, v in d["stats"].items()},
                   impute_zeros=d["impute_zeros"], counts=d["counts"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a one-row JSON table at ``path``."""
        spark.createDataFrame([(self.to_json(),)], "params string").coalesce(1) \
            .write.mode("errorifexists").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScalingModel":
        rows = spark.read.schema("params string").json(path).take(2)
        if len(rows) != 1:
            raise ValueError(f"no scaling parameters at {path}")
        return cls.from_json(rows[0]["params"])


def fit_scaling(df: DataFrame, impute: bool = True,
                counts: list[str] | None = None) -> ScalingModel:
    """Fit every scaling parameter on ``df`` (three aggregations over the clients).

    ``df`` should be persisted by the caller: it is scanned once per
    fitted stage.
    """
    counts = counts or list(schemas.COUNT_FEATURES)
    fit = fit_box_cox(shifted(df.select(*counts), counts), counts)
    lambdas = {feature: lam for feature, (lam, _) in fit.items()}
    for c in counts:
        lambdas.setdefault(c, 1.0)
    transformed = box_cox_transform(df.select(*counts), lambdas)
    means = impute_means(transformed, counts) if impute else {c: None for c in counts}
    imputed = impute_zeros(transformed, means) if impute else transformed
    stats = standard_stats(l2_normalize(imputed, counts), counts)
    return ScalingModel(lambdas=lambdas, impute=means, stats=stats, impute_zeros=impute,
                        counts=counts)


def scaled_output(df: DataFrame, keep: list[str]) -> DataFrame:
    """Scaled features in model order, preceded and followed by ``keep`` columns."""
    head = [c for c in keep if c == "client_id"]
    tail = [c for c in keep if c != "client_id"]
    return df.select(*head, *schemas.MODEL_FEATURES, *tail)
