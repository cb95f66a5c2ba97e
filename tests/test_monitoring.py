"""Watching factors on panels made up for the tests."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from factorframe.operators import monitoring


def made_up(periods: int, entities: int, factors: list[str], first: int = 0) -> pd.DataFrame:
    """Values with ties and gaps."""
    random = np.random.default_rng(first + 5)
    rows = pd.DataFrame({"timestamp": np.repeat(np.arange(first, first + periods), entities)})
    for at, name in enumerate(["y", *factors]):
        rows[name] = np.round(random.normal(at / 10, 1, len(rows)), 1 + at % 3)
    return rows


def as_rows(spark, rows: pd.DataFrame):
    return spark.createDataFrame([tuple(None if v != v else v for v in row) for row in
                                  rows.astype(object).itertuples(index=False)],
                                 ", ".join(f"{c} {'int' if c == 'timestamp' else 'double'}" for c in rows))


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_factor_screen_ranks_a_dozen_factors_a_row(spark):
    factors = [f"f{n}" for n in range(14)]
    rows = made_up(4, 30, factors)
    rows.loc[::3, "f1"] = np.nan
    rows["f2"] = 1.5
    found = monitoring.factor_screen(as_rows(spark, rows), factors)
    assert "Window" not in plan_of(found) and "Expand" not in plan_of(found)  # no row for every value
    found = found.toPandas().set_index("factor")
    assert len(found) == 14 and found.loc["f2", "periods"] == 0
    for name in ("f0", "f1", "f13"):
        ic = [part[name].rank().corr(part["y"][part[name].notna()].rank())
              for _, part in rows.groupby("timestamp")]
        assert found.loc[name, "mean_ic"] == pytest.approx(np.mean(ic), abs=1e-12)
        assert found.loc[name, "sd_ic"] == pytest.approx(np.std(ic, ddof=1), abs=1e-12)


def test_factor_drift_sends_values_once_and_compares_them_in_bins(spark):
    factors = [f"f{n}" for n in range(13)]
    train, test = made_up(5, 40, factors), made_up(3, 30, factors, first=5)
    test["f1"] += 9
    test.loc[test["timestamp"] == 6, "f2"] = np.nan
    train["f3"] = np.nan
    found = monitoring.factor_drift(as_rows(spark, train), as_rows(spark, test), factors, values_per_bin=30)
    assert plan_of(found).count("Window") <= 2  # both over bins, none over values
    found = found.toPandas().set_index(["factor", "timestamp"])
    assert len(found) == 39
    assert found.loc[("f2", 6)].isna()[["outside_share", "distance"]].all()
    assert found.loc["f3"].isna()[["outside_share", "distance"]].all(axis=None)
    assert (found.loc["f1", "distance"] == 1).all()
    for name in ("f0", "f2", "f12"):
        known = np.sort(train[name])
        for period, part in test.groupby("timestamp"):
            own = np.sort(part[name].dropna())
            if len(own):
                at = np.union1d(known, own)
                apart = np.abs(np.searchsorted(own, at, side="right") / len(own)
                               - np.searchsorted(known, at, side="right") / len(known))
                assert found.loc[(name, period), "distance"] == pytest.approx(apart.max(), abs=1e-12)
                outside = np.mean((own < known[0]) | (own > known[-1]))
                assert found.loc[(name, period), "outside_share"] == pytest.approx(outside, abs=1e-12)
