"""Power-transform lambdas agree with a NumPy grid search; z-scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisa.operators.transforms import fit_power_lambda, power_transform, standard_scale


def yj(x, lam):
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else np.expm1(lam * np.log1p(x[pos])) / lam
    a = 2 - lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(a) < 1e-12 else -np.expm1(a * np.log1p(-x[~pos])) / a
    return out


def bc(x, lam):
    return np.log(x) if abs(lam) < 1e-12 else np.expm1(lam * np.log(x)) / lam


def best_lambda(x, method):
    g, jac = (yj, np.sum(np.sign(x) * np.log1p(np.abs(x)))) if method == "yeo-johnson" else (bc, np.sum(np.log(x)))
    grid = np.linspace(-4, 4, 8001)
    ll = [-len(x) / 2 * np.log(np.var(g(x, lam))) + (lam - 1) * jac for lam in grid]
    i = int(np.argmax(ll))
    fine = np.linspace(grid[i] - 1e-3, grid[i] + 1e-3, 2001)
    ll = [-len(x) / 2 * np.log(np.var(g(x, lam))) + (lam - 1) * jac for lam in fine]
    return fine[int(np.argmax(ll))]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    return {
        "skewed": rng.lognormal(2, 0.8, 400),
        "mixed": rng.normal(1, 3, 300),
        "counts": rng.poisson(3, 250).astype(float),
    }


def test_yeo_johnson_lambda(spark, groups):
    rows = [(k, float(v)) for k, vals in groups.items() for v in vals] + [("const", 4.0)] * 3
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r.g: r["lambda"] for r in fit_power_lambda(df, ["g"]).collect()}
    for k, vals in groups.items():
        assert got[k] == pytest.approx(best_lambda(vals, "yeo-johnson"), abs=2e-6, rel=1e-4)
    assert got["const"] == 1.0


def test_box_cox_transform_standardised(spark, groups):
    x = groups["skewed"]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(x)], "i long, value double")
    out = power_transform(df, [], "value", method="box-cox").orderBy("i").collect()
    lam = out[0]["lambda"]
    assert lam == pytest.approx(best_lambda(x, "box-cox"), abs=2e-6, rel=1e-4)
    g = bc(x, lam)
    want = (g - g.mean()) / g.std()
    assert np.allclose([r.transformed for r in out], want, atol=1e-6)


def test_box_cox_rejects_non_positive(spark):
    df = spark.createDataFrame([(1.0,), (0.0,)], "value double")
    with pytest.raises(ValueError):
        fit_power_lambda(df, [], method="box-cox")


def test_standard_scale(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", 2.0), ("b", 2.0)], "g string, x double")
    got = sorted((r.g, r.z_x) for r in standard_scale(df, ["x"], ["g"]).collect() if r.z_x is not None)
    assert got == [("a", -1.0), ("a", 1.0), ("b", 0.0), ("b", 0.0)]
    assert standard_scale(df, ["x"], ["g"]).where(F.col("x").isNull()).collect()[0].z_x is None


def test_steep_lambdas_keep_their_digits(spark, small_dir):
    """Every room type and numeric column of the listings, narrow ones like coordinates included."""
    from brisa.plans import listings

    rows = listings._category_transformed(spark, small_dir).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.room_type, r.column_name), []).append((r.value, r.transformed, r["lambda"]))
    assert len(groups) == 32
    for name, found in groups.items():
        x, z, lam = np.array(found, dtype=np.longdouble).T
        sign = 1 if (x >= 0).all() else -1
        logs, power = np.log1p(np.abs(x)), lam[0] if sign > 0 else 2 - lam[0]
        assert (x * sign >= 0).all()
        spread = logs - logs.mean()
        g = sign * (spread if abs(power) < 1e-12 else np.expm1(power * spread) / power)
        want = (g - g.mean()) / g.std() if g.std() else 0 * g
        assert np.allclose(z.astype(float), want.astype(float), atol=1e-4), name
