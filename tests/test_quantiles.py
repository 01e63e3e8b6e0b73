"""Exact quantiles from sketch brackets against NumPy's linear quantiles."""

import numpy as np
import pytest

from brisa.operators.profile import exact_quantiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    # One hot group (a large share of rows, many repeats of one value), tiny
    # groups of one and two rows, a constant group and a null key.
    out = [("hot", float(v)) for v in rng.normal(0, 1, 30000)] + [("hot", 3.0)] * 12000
    out += [("dup", 1.0)] * 7 + [("one", 2.5), ("two", 1.0), ("two", 4.0)]
    out += [(None, float(v)) for v in rng.integers(0, 5, 101)] + [("gone", None)]
    return out


@pytest.mark.parametrize("accuracy", [100_000, 100])
def test_exact_quantiles_match_numpy(spark, rows, accuracy):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["__q"]) for r in exact_quantiles(df, "v", PROBS, ["g"], accuracy).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vs in groups.items():
        n, qs = got[g]
        assert n == len(vs)
        assert None not in qs
        assert np.allclose(qs, np.quantile(np.array(vs), PROBS, method="linear"), rtol=1e-12, atol=1e-12), g


def test_exact_quantiles_without_groups(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    (row,) = exact_quantiles(df, "v", [0.25, 0.5, 0.75], accuracy=50).collect()
    vs = np.array([v for _, v in rows if v is not None])
    assert row["n"] == len(vs)
    assert np.allclose(row["__q"], np.quantile(vs, [0.25, 0.5, 0.75], method="linear"), rtol=1e-12)


def test_describe_paths_agree(spark, rows):
    from brisa.operators.profile import describe

    df = spark.createDataFrame(rows, "g string, v double")
    bracketed = sorted(describe(df, "v", ["g"]).collect(), key=lambda r: str(r["g"]))
    in_memory = sorted(describe(df, "v", ["g"], small_groups=True).collect(), key=lambda r: str(r["g"]))
    assert len(bracketed) == len(in_memory)
    for a, b in zip(bracketed, in_memory):
        assert a["g"] == b["g"] and a["n"] == b["n"]
        for c in a.asDict():
            if c != "g" and a[c] is not None:
                assert a[c] == pytest.approx(b[c], rel=1e-12, abs=1e-12), (a["g"], c)
