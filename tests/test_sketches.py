"""Approximate queries stay within their stated error against brute force."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from retention.plans import backtest, customers
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_score_deciles_within_rank_error(spark, scale):
    tables = data_dir(scale)
    values = defaultdict(list)
    for r in backtest.current_scores(spark, tables).select("model_name", "score").collect():
        values[r.model_name].append(r.score)
    for r in backtest.score_quantiles_approx(spark, tables).collect():
        xs = sorted(values[r.model_name])
        n = len(xs)
        below = bisect.bisect_left(xs, r.value)
        at_or_below = bisect.bisect_right(xs, r.value)
        assert below <= (r.q + 0.001) * n and at_or_below >= (r.q - 0.001) * n
        assert r.value in xs


def test_feature_quartiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    clean = customers.clean_history(spark, tables).collect()
    got = customers.feature_percentiles_by_class(spark, tables).collect()
    assert len(got) == 5 * 2 * 3
    for r in got:
        xs = sorted(float(getattr(c, r.feature)) for c in clean if c.churn == r.churn)
        n = len(xs)
        assert bisect.bisect_left(xs, r.value) <= (r.p + 0.01) * n
        assert bisect.bisect_right(xs, r.value) >= (r.p - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binned_auc_is_close_to_exact(spark, scale):
    tables = data_dir(scale)
    exact = {r.model_name: r for r in backtest.auc_roc(spark, tables).collect()}
    for r in backtest.auc_binned(spark, tables).collect():
        assert (r.n, r.churners) == (exact[r.model_name].n, exact[r.model_name].churners)
        assert abs(r.auc - exact[r.model_name].auc) <= 0.005
