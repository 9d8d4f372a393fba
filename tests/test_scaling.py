import math

import numpy as np
from pyspark.sql import functions as F

from lapsewatch.operators import model as M, scaling as SC


def col(df, c):
    return [r[c] for r in df.orderBy("i").collect()]


def test_box_cox_values(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 0.0)], "i int, v double")
    for lam, want in [(0.5, 2.0), (0.0, math.log(4)), (-1.0, 0.75)]:
        got = col(SC.box_cox_transform(df, {"v": lam}), "v")
        assert abs(got[0] - want) < 1e-12 and got[1] == 0.0
    neg = spark.createDataFrame([(1, -1.0), (2, None), (3, -5.0)], "i int, v double")
    assert col(SC.box_cox_transform(neg, {"v": 0.5}), "v") == [None, None, None]


def test_impute_zeros(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 2.0), (3, 4.0), (4, None), (5, -0.0)], "i int, v double")
    means = SC.impute_means(df, ["v"])
    assert col(SC.impute_zeros(df, means), "v") == [3.0, 2.0, 4.0, 3.0, 3.0]
    zeros = spark.createDataFrame([(1, 0.0), (2, 0.0)], "i int, v double")
    assert col(SC.impute_zeros(zeros, SC.impute_means(zeros, ["v"])), "v") == [0.0, 0.0]


def test_l2_normalize(spark):
    df = spark.createDataFrame([(1, 3.0, 4.0), (2, 0.0, 0.0), (3, None, 1.0)], "i int, a double, b double")
    out = SC.l2_normalize(df, ["a", "b"]).orderBy("i").collect()
    assert (out[0]["a"], out[0]["b"]) == (0.6, 0.8)
    assert (out[1]["a"], out[1]["b"]) == (0.0, 0.0)
    assert (out[2]["a"], out[2]["b"]) == (None, None)


def test_standardize(spark):
    df = spark.createDataFrame([(1, 0.0, 5.0), (2, 3.0, 5.0), (3, 6.0, 5.0), (4, None, None)],
                               "i int, a double, b double")
    out = SC.standardize(df, SC.standard_stats(df, ["a", "b"]))
    assert col(out, "a") == [-1.0, 0.0, 1.0, None]
    assert col(out, "b") == [0.0, 0.0, 0.0, None]


def numpy_box_cox_lambda(x):
    x = np.asarray(x, dtype=float)
    grid = np.arange(-5, 5.00001, 0.0005)
    best, best_l = None, -np.inf
    for lam in grid:
        y = np.log(x) if abs(lam) < 1e-12 else (x ** lam - 1) / lam
        ll = (lam - 1) * np.log(x).sum() - len(x) / 2 * np.log(y.var())
        if ll > best_l:
            best, best_l = lam, ll
    return best


def test_box_cox_fit_matches_fine_search(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.poisson(3, 400) + 1, rng.poisson(40, 50) + 1]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    got = SC.box_cox_fit(df.repartition(5), ["v"]).first()
    assert got["n"] == len(x)
    assert abs(got["lambda"] - numpy_box_cox_lambda(x)) <= 0.01


def test_box_cox_fit_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (None,), (-1.0,)], "v double")
    got = SC.box_cox_fit(df, ["v"]).first()
    assert got["lambda"] == 1.0 and got["n"] == 2


def test_scaling_save_load_round_trip(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(f"c{i}", *map(float, rng.poisson(4, 4)), float(rng.integers(0, 500)))
            for i in range(200)]
    df = spark.createDataFrame(rows, "client_id string, bounces double, events double, "
                                     "page_views double, sessions double, session_duration double")
    fitted = SC.fit_scaling(df)
    path = str(tmp_path / "scaling")
    fitted.save(spark, path)
    again = SC.ScalingModel.load(spark, path)
    a = sorted(map(tuple, fitted.transform(df).collect()))
    b = sorted(map(tuple, again.transform(df).collect()))
    assert a == b
    scaled = fitted.transform(df)
    stats = scaled.agg(*[F.avg(c).alias(c) for c in ["bounces", "sessions"]]).first()
    assert abs(stats["bounces"]) < 1e-9 and abs(stats["sessions"]) < 1e-9


def test_evaluate_example(spark):
    df = spark.createDataFrame([("t", 0.8, 1.0), ("t", 0.5, 0.0), ("t", 0.25, 1.0)],
                               "split string, prediction double, churned double")
    row = M.evaluate(df).first()
    assert row["rows"] == 3
    assert abs(row["accuracy"] - 2 / 3) < 1e-12
    assert abs(row["loss"] - 0.767528) < 1e-6


def test_fits_ignore_non_finite_values(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, 1.0), (2, 3.0), (3, nan), (4, 0.0)], "i int, v double")
    assert SC.impute_means(df, ["v"]) == {"v": 2.0}
    stats = SC.standard_stats(df, ["v"])
    assert stats["v"][0] == 4.0 / 3
    out = col(SC.standardize(df, stats), "v")
    assert math.isnan(out[2]) and out[0] < 0 < out[1]
    x = [2.0, 3.0, 3.0, 5.0, 9.0, 4.0, 2.0]
    clean = SC.box_cox_fit(spark.createDataFrame([(v,) for v in x], "v double"), ["v"]).first()
    dirty = SC.box_cox_fit(spark.createDataFrame([(v,) for v in x + [nan, float("inf")]], "v double"),
                           ["v"]).first()
    assert clean == dirty
