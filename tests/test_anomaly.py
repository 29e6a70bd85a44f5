"""Detector bands against hand-computed answers and a pandas rolling reference."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from feedlens.operators import anomaly

BASE = [100, 102, 98, 101, 99, 103, 97, 100, 102, 98]


def _series(spark, values, metric="views"):
    t0 = dt.datetime(2024, 6, 1)
    rows = [(metric, t0 + dt.timedelta(minutes=15 * i), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, period timestamp, value double")


@pytest.mark.parametrize(
    "x, sigma, iqr",
    [(105, False, False), (109, True, False), (110.5, True, False), (150, True, True), (50, True, True)],
)
def test_last_row_bands(spark, x, sigma, iqr):
    s = _series(spark, BASE + [x])
    last = anomaly.detector_bands(s).orderBy("period").collect()[-1]
    assert (last.sigma_low, last.sigma_up) == (pytest.approx(92.893622, abs=1e-6), pytest.approx(107.239712, abs=1e-6))
    assert (last.iqr_low, last.iqr_up) == (pytest.approx(89.5), pytest.approx(110.5))
    assert (last.sigma_anomaly, last.iqr_anomaly) == (sigma, iqr)
    alerts = anomaly.consensus_alerts(s).collect()
    assert bool(alerts) == (sigma and iqr)
    if alerts:
        pay = anomaly.alert_payload(anomaly.consensus_alerts(s)).first()
        assert pay.deviation_pct == {150: 53.06, 50: 48.98}[x]


def test_short_series_never_alerts(spark):
    s = _series(spark, [1, 1, 1, 1, 1, 1, 50])
    assert anomaly.consensus_alerts(s, latest_only=False).count() == 0


def test_constant_then_change_alerts(spark):
    s = _series(spark, [5] * 12 + [6])
    assert [r.value for r in anomaly.consensus_alerts(s).collect()] == [6.0]


def test_bands_match_pandas_rolling(spark):
    values = [10, 12, 9, None, 11, 15, 14, 13, 40, 12, 11, 12, 13, 9, 10, 12]
    s = _series(spark, values)
    got = anomaly.sigma_band(s).orderBy("period").toPandas()
    v = pd.Series(values, dtype="float64")
    mean = v.shift(1).rolling(5).mean()
    std = v.shift(1).rolling(5).std()
    lo = (mean - 3 * std).rolling(3, min_periods=1).mean()
    up = (mean + 3 * std).rolling(3, min_periods=1).mean()
    pd.testing.assert_series_equal(got["low"], lo, check_names=False, atol=1e-9)
    pd.testing.assert_series_equal(got["up"], up, check_names=False, atol=1e-9)
    iqr = anomaly.iqr_band(s).orderBy("period").toPandas()
    q1 = v.shift(1).rolling(7).quantile(0.25)
    q3 = v.shift(1).rolling(7).quantile(0.75)
    pd.testing.assert_series_equal(iqr["low"], (q1 - 3 * (q3 - q1)).rolling(4, min_periods=1).mean(), check_names=False, atol=1e-9)
    pd.testing.assert_series_equal(iqr["up"], (q3 + 3 * (q3 - q1)).rolling(4, min_periods=1).mean(), check_names=False, atol=1e-9)


def test_series_are_independent_per_metric(spark):
    a = _series(spark, BASE + [150], "views")
    b = _series(spark, BASE + [100], "likes")
    alerts = anomaly.consensus_alerts(a.unionByName(b)).collect()
    assert [r.metric for r in alerts] == ["views"]
