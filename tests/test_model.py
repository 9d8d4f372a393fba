import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import model as M


def newton_logistic(X, y, iters=50):
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = Xb.T @ (p - y) / len(y)
        hess = (Xb * (p * (1 - p))[:, None]).T @ Xb / len(y)
        w -= np.linalg.solve(hess + 1e-12 * np.eye(len(w)), grad)
    return w


def mean_loss(Xb, y, w):
    p = np.clip(1 / (1 + np.exp(-Xb @ w)), 1e-15, 1 - 1e-15)
    return float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def synthetic(spark, n=600, seed=11):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, len(schemas.MODEL_FEATURES)))
    true_w = np.array([0.8, -0.5, 0.3, 1.1, 0.0, 0.2, -0.3, 0.6])
    y = (rng.random(n) < 1 / (1 + np.exp(-(X @ true_w - 0.2)))).astype(float)
    rows = [(f"c{i}", *map(float, X[i]), float(y[i])) for i in range(n)]
    cols = ", ".join(f"{c} double" for c in schemas.MODEL_FEATURES)
    return X, y, spark.createDataFrame(rows, f"client_id string, {cols}, churned double")


def test_fit_reaches_minimum_loss(spark):
    X, y, df = synthetic(spark)
    model, _ = M.fit_churn_model(df.repartition(4))
    w_np = newton_logistic(X, y)
    Xb = np.hstack([X, np.ones((len(X), 1))])
    ours = np.array(model.weights + [model.intercept])
    assert mean_loss(Xb, y, ours) - mean_loss(Xb, y, w_np) < 1e-4
    assert np.allclose(ours, w_np, atol=1e-3)


def test_scores_match_sigmoid_and_null_rows(spark):
    X, y, df = synthetic(spark, n=50)
    model = M.ChurnModel(weights=[0.1] * 8, intercept=-0.2)
    with_null = df.withColumn("bounces", F.when(F.col("client_id") == "c0", None)
                              .otherwise(F.col("bounces")))
    got = {r["client_id"]: r["prediction"] for r in M.score(with_null, model).collect()}
    assert got["c0"] is None
    expect = 1 / (1 + np.exp(-(X[1] @ np.full(8, 0.1) - 0.2)))
    assert abs(got["c1"] - expect) < 1e-12
    assert all(0 < v < 1 for k, v in got.items() if k != "c0")


def test_save_and_load_score_identically(spark, tmp_path):
    _, _, df = synthetic(spark, n=200)
    model, fitted = M.fit_churn_model(df)
    path = str(tmp_path / "model")
    M.save_model(spark, fitted, list(model.features), path)
    again = M.load_model(spark, path)
    assert again.features == model.features
    a = sorted(map(tuple, M.score(df, model).collect()))
    b = sorted(map(tuple, M.score(df, again).collect()))
    assert a == b


def test_fit_rejects_empty_and_single_class(spark):
    _, _, df = synthetic(spark, n=40)
    with pytest.raises(ValueError):
        M.fit_churn_model(df.where(F.lit(False)))
    with pytest.raises(ValueError):
        M.fit_churn_model(df.withColumn("churned", F.lit(1.0)))


def test_split_is_stable_and_complete(spark):
    ids = spark.range(20000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("client_id"))
    one = M.split_clients(ids.coalesce(1))
    many = M.split_clients(ids.repartition(9))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    shares = {r["split"]: r["count"] / 20000 for r in one.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.64) < 0.01
    assert abs(shares["validation"] - 0.16) < 0.01
    assert abs(shares["test"] - 0.20) < 0.01
