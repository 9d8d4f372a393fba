"""Scales the clients of many runs and fits a churn model for each, all runs in the same jobs.

Every table has one row per run and client. Fitting needs sums per run only:
the power transform's likelihood over a histogram, column means and
deviations, and for the models the gradient and curvature of the loss, from
which Newton's method takes the next weights of every run at once. No run's
clients are gathered in one task, and what reaches the driver is a few
numbers for each run.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.functions import columns as C
from lapsewatch.operators import scaling as SC
from lapsewatch.operators.model import complete_rows

# Newton's steps stop when no run's mean loss improves by more than this.
SETTLED = 1e-10
MOST_STEPS = 200


def fit_exponents(rows: DataFrame, run: str, counts: list[str]) -> dict:
    """Per run and count, the Box-Cox exponent of greatest likelihood for ``value + 1``; 1 without distinct values.

    Same likelihood as :func:`~lapsewatch.operators.scaling.fit_box_cox`, searched in
    three ever finer grids around each run's best exponent, down to 0.0001.
    """
    keys = [run, "feature"]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c) + 1).cast("double").alias("x"))
                                 for c in counts])).alias("v")
    long = rows.select(run, values).select(run, "v.*").where(SC.finite("x") & (F.col("x") > 0))
    hist = long.groupBy(*keys, "x").agg(F.count(F.lit(1)).cast("double").alias("w")).persist()
    try:
        base = hist.groupBy(*keys).agg(F.sum("w").alias("n"), (F.sum(F.col("w") * F.log("x")) / F.sum("w")).alias("g"),
                                       (F.min("x") < F.max("x")).alias("varied")).where("varied").drop("varied")
        found = {(r[run], r["feature"]): (r["n"], r["g"], 0.0) for r in base.collect()}
        for step, reach in ((0.1, 50), (0.005, 20), (0.0001, 50)):
            if not found:
                break
            groups = rows.sparkSession.createDataFrame(
                [(*k, *v) for k, v in found.items()],
                f"{run} {rows.schema[run].dataType.simpleString()}, feature string, n double, g double, centre double")
            lam = F.round(F.col("centre") + F.col("k") * F.lit(step), 6)
            scaled_log = F.log("x") - F.col("g")
            z = F.when(F.col("lam") == 0, scaled_log).otherwise((F.exp(F.col("lam") * scaled_log) - 1) / F.col("lam"))
            moments = (hist.join(groups, keys)
                       .select(*keys, "x", "w", "n", "g", "centre", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("k"))
                       .withColumn("lam", F.greatest(F.lit(-5.0), F.least(F.lit(5.0), lam))).withColumn("z", z)
                       .groupBy(*keys, "lam").agg(F.first("n").alias("n"), F.sum(F.col("w") * F.col("z")).alias("s1"),
                                                  F.sum(F.col("w") * F.col("z") * F.col("z")).alias("s2")))
            spread = F.col("s2") / F.col("n") - F.pow(F.col("s1") / F.col("n"), 2)
            best = (moments.withColumn("spread", spread).where(SC.finite("spread") & (F.col("spread") > 0))
                    .groupBy(*keys).agg(F.min_by("lam", "spread").alias("lam")))
            # With n and the geometric mean fixed, the likelihood is greatest where the spread is least.
            found = {(r[run], r["feature"]): (*found[r[run], r["feature"]][:2], r["lam"]) for r in best.collect()}
        return {k: v[2] for k, v in found.items()}
    finally:
        hist.unpersist()


def _joined(rows: DataFrame, run: str, values: dict, names: list[str]) -> DataFrame:
    """``rows`` with the numbers that their run has; ``values`` maps runs to one number (or None) per name."""
    schema = f"{run} {rows.schema[run].dataType.simpleString()}, " + ", ".join(f"{n} double" for n in names)
    table = rows.sparkSession.createDataFrame([(k, *v) for k, v in values.items()], schema)
    return rows.join(table, run)


def _powered(rows: DataFrame, run: str, models: dict) -> DataFrame:
    counts = schemas.COUNT_FEATURES
    names = [f"_{c}" for c in counts]
    placed = _joined(rows, run, {r: [m.lambdas[c] for c in counts] for r, m in models.items()}, names)
    return placed.withColumns({c: C.box_cox(F.col(c) + 1, F.col(f"_{c}")) for c in counts}).drop(*names)


def _unit(powered: DataFrame, run: str, models: dict) -> DataFrame:
    """Zero and missing counts imputed, then every row scaled to unit length."""
    counts = schemas.COUNT_FEATURES
    names = [f"_{c}" for c in counts]
    filled = _joined(powered, run, {r: [m.impute[c] for c in counts] for r, m in models.items()}, names)
    filled = filled.withColumns({c: F.when(F.col(c).isNull() | (F.col(c) == 0), F.coalesce(f"_{c}", c)).otherwise(F.col(c))
                                 for c in counts}).drop(*names)
    return SC.l2_normalize(filled, counts)


def fit_scaling_runs(rows: DataFrame, run: str) -> dict:
    """The :class:`~lapsewatch.operators.scaling.ScalingModel` of every run, each fitted on that run's clients alone.

    ``rows`` is read several times, so it should be a staged table.
    """
    counts = schemas.COUNT_FEATURES
    exponents = fit_exponents(rows, run, counts)
    models = {r[0]: SC.ScalingModel({c: exponents.get((r[0], c), 1.0) for c in counts}, {}, {})
              for r in rows.select(run).distinct().collect()}
    powered = _powered(rows, run, models)
    known = {c: F.when((F.col(c) != 0) & SC.finite(c), F.col(c)) for c in counts}
    for r in powered.groupBy(run).agg(*[F.avg(known[c]).alias(c) for c in counts]).collect():
        models[r[run]].impute = {c: r[c] for c in counts}
    finite = {c: F.when(SC.finite(c), F.col(c)) for c in counts}
    stats = _unit(powered, run, models).groupBy(run).agg(*[F.avg(finite[c]).alias(f"m_{c}") for c in counts],
                                                         *[F.stddev_samp(finite[c]).alias(f"s_{c}") for c in counts])
    for r in stats.collect():
        models[r[run]].stats = {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in counts}
    return models


def transform_runs(rows: DataFrame, run: str, models: dict) -> DataFrame:
    """The clients of every run in ``models``, scaled with that run's parameters. Other columns stay."""
    counts = schemas.COUNT_FEATURES
    both = [f"_{k}_{c}" for c in counts for k in "ms"]
    placed = _joined(_unit(_powered(rows, run, models), run, models), run,
                     {r: [v for c in counts for v in m.stats[c]] for r, m in models.items()}, both)

    def score(c: str) -> Column:
        mean, deviation = F.col(f"_m_{c}"), F.col(f"_s_{c}")
        same = deviation.isNull() | F.isnan(deviation) | (deviation == 0)
        return (F.when(F.col(c).isNull() | mean.isNull(), F.col(c)).when(same, F.lit(0.0))
                .otherwise((F.col(c) - mean) / deviation))

    return SC.log_duration(placed.withColumns({c: score(c) for c in counts}).drop(*both))


def scale_runs(rows: DataFrame, run: str) -> DataFrame:
    """Scale the features of every run's clients with parameters fitted on that run alone."""
    return transform_runs(rows, run, fit_scaling_runs(rows, run))


def label_runs(clients: DataFrame, run: str) -> DataFrame:
    """``clients`` with their run's ``threshold`` (mean recency) and whether their own recency is above it, as ``churned``."""
    thresholds = clients.groupBy(run).agg(F.avg("days_since_last_session").alias("threshold"))
    return (clients.join(thresholds, run)
            .withColumn("churned", (F.col("days_since_last_session") > F.col("threshold")).cast("double")))


def _margin(features: list[str]) -> Column:
    """``w . x + b`` with the weights in the columns ``_w0``, ``_w1``, ...; the last one is the intercept."""
    return sum((F.col(f"_w{i}") * F.col(f) for i, f in enumerate(features)), F.col(f"_w{len(features)}"))


def fit_models(train: DataFrame, run: str, label: str = "churned") -> dict:
    """Weights (intercept last) of an unregularised logistic model for every run of ``train``.

    The minimum is the one that :func:`~lapsewatch.operators.model.fit_churn_model`
    seeks. Runs without complete rows or with a single class have no entry.
    ``train`` is read once for each of Newton's steps.
    """
    features = list(schemas.MODEL_FEATURES)
    rows = complete_rows(train, features + [label])
    d = len(features) + 1
    classes = rows.groupBy(run).agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low < high").collect()
    weights = {r[run]: np.zeros(d) for r in classes}
    best = {k: (math.inf, w) for k, w in weights.items()}
    step, done = {k: np.zeros(d) for k in weights}, {}
    x = [*[F.col(f) for f in features], F.lit(1.0)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    for _ in range(MOST_STEPS):
        if not weights:
            return done
        # Only runs that haven't settled are joined, so the others cost nothing.
        z, y = _margin(features), F.col(label)
        placed = (_joined(rows, run, {k: w.tolist() for k, w in weights.items()}, [f"_w{i}" for i in range(d)])
                  .withColumn("_z", z).withColumn("_p", C.sigmoid(F.col("_z"))))
        # ln(1 + e^z) - y z, which doesn't overflow.
        loss = F.greatest("_z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("_z"))) - y * F.col("_z")
        sums = placed.groupBy(run).agg(
            F.count(F.lit(1)).alias("n"), F.sum(loss).alias("loss"),
            F.array(*[F.sum((F.col("_p") - y) * x[i]) for i in range(d)]).alias("slope"),
            F.array(*[F.sum(F.col("_p") * (1 - F.col("_p")) * x[i] * x[j]) for i, j in pairs]).alias("curve"))
        for r in sums.collect():
            k, now = r[run], r["loss"] / r["n"]
            before, at = best[k]
            if before - now <= SETTLED and before - now >= 0 or np.abs(step[k]).max() < 1e-12 and before < math.inf:
                done[k] = weights.pop(k) if now <= before else at
                weights.pop(k, None)
            elif now > before:
                # Too far: half the step from the best weights so far.
                step[k] = step[k] / 2
                weights[k] = at + step[k]
            else:
                best[k] = (now, weights[k])
                curve = np.zeros((d, d))
                for (i, j), value in zip(pairs, r["curve"]):
                    curve[i, j] = curve[j, i] = value
                # Device flags can add up to the intercept; the smallest step settles what they leave open.
                step[k] = -np.linalg.lstsq(curve, np.array(r["slope"]), rcond=1e-12)[0]
                weights[k] = weights[k] + step[k]
    raise RuntimeError(f"churn models of runs {sorted(weights)} didn't settle within {MOST_STEPS} steps")


def score_runs(rows: DataFrame, run: str, weights: dict) -> DataFrame:
    """``rows`` of the runs in ``weights`` with the churn probability as ``prediction``; NULL for incomplete features."""
    features = list(schemas.MODEL_FEATURES)
    names = [f"_w{i}" for i in range(len(features) + 1)]
    whole = F.lit(True)
    for f in features:
        whole = whole & SC.finite(f)
    placed = _joined(rows, run, {k: list(map(float, w)) for k, w in weights.items()}, names)
    return placed.withColumn("prediction", F.when(whole, C.sigmoid(_margin(features)))).drop(*names)
