"""Golden values on a 23-row scored table with tied scores that straddle
decile boundaries, scores exactly on thresholds and N not divisible by 10."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retention.operators import deciles, evaluation, ranking

# Made-up scores and labels chosen to exercise ties across decile boundaries.
SCORES = [.95, .90, .85, .70, .70, .60, .50, .45, .40, .35, .30, .30, .25, .20, .15, .15,
          .10, .10, .05, .05, .02, .01, .00]
LABELS = [1, 1, 0, 1, 0, 1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", i + 1, s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "model_name string, customer_id long, score double, label int")


def test_auc(scored):
    row = evaluation.auc_exact(scored).collect()[0]
    assert (row.n, row.churners) == (23, 7)
    assert row.auc == pytest.approx(91.5 / 112, abs=1e-12)


def test_auc_of_reversed_scores_is_complement(scored):
    flipped = scored.withColumn("score", F.lit(1.0) - F.col("score"))
    a = evaluation.auc_exact(scored).collect()[0].auc
    b = evaluation.auc_exact(flipped).collect()[0].auc
    assert a + b == pytest.approx(1.0, abs=1e-12)


def test_sweep_counts(scored):
    rows = evaluation.threshold_sweep(scored).orderBy("i").collect()
    assert [r.tp for r in rows] == [7, 7, 7, 6, 6, 6, 5, 5, 5, 4, 4]
    assert [r.fp for r in rows] == [15, 11, 9, 8, 7, 6, 5, 4, 3, 3, 2]
    assert [r.fn for r in rows] == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3, 3]
    assert [r.tn for r in rows] == [1, 5, 7, 8, 9, 10, 11, 12, 13, 13, 14]
    assert rows[3].threshold == 0.15


def test_cutoff(scored):
    sweep = evaluation.threshold_sweep(scored, keep_totals=True)
    row = evaluation.select_cutoff(sweep).collect()[0]
    assert (row.i, row.cutoff) == (6, 0.30)


def test_gain_lift(scored):
    rows = deciles.gain_lift(deciles.decile_tallies(scored)).orderBy("decile").collect()
    assert [r.cum_churners for r in rows] == [2, 3, 4, 5, 6, 6, 7, 7, 7, 7]
    assert [r.churn_pct for r in rows] == [86.96, 43.48, 43.48, 43.48, 43.48, 0.0, 43.48, 0.0, 0.0, 0.0]
    assert [r.gain for r in rows] == [28.57, 42.86, 57.14, 71.43, 85.71, 85.71, 100.0, 100.0, 100.0, 100.0]
    assert [r.lift for r in rows] == [2.86, 2.14, 1.90, 1.79, 1.71, 1.43, 1.43, 1.25, 1.11, 1.0]
    assert rows[-1].churn_pct_running_sum == pytest.approx(304.36)


def test_prefix_sizes_are_floor_based_not_ntile(scored):
    rows = deciles.decile_counts(deciles.decile_tallies(scored)).orderBy("decile").collect()
    assert [r.prefix_rows for r in rows] == [2, 4, 6, 9, 11, 13, 16, 18, 20, 23]


def test_prefix_precision_recall(scored):
    rows = deciles.decile_precision_recall(deciles.decile_tallies(scored)).orderBy("decile").collect()
    assert [round(r.precision, 4) for r in rows] == [1.0, 0.75, 0.6667, 0.6667, 0.6667, 0.6667,
                                                     0.6667, 0.6667, 0.6667, 0.6667]
    assert [round(r.recall, 4) for r in rows] == [1.0, 1.0, 1.0, 0.8, 0.6667, 0.6667,
                                                  0.5714, 0.5714, 0.5714, 0.5714]


def test_top_half(scored):
    ranked = ranking.rank_by_risk(scored, size_col="n")
    kept = deciles.top_fraction(ranked, "0.5").select("customer_id").collect()
    assert sorted(r.customer_id for r in kept) == list(range(1, 12))


def test_ranks_do_not_depend_on_partitioning(spark, scored):
    expected = {r.customer_id: r["rank"] for r in ranking.rank_by_risk(scored).collect()}
    for parts in (1, 3, 7):
        for limit in (0, 1000):
            ranked = ranking.rank_within(scored.repartition(parts), ["model_name"],
                                         [F.col("score").desc(), F.col("customer_id")],
                                         num_partitions=parts, window_limit=limit)
            assert {r.customer_id: r["rank"] for r in ranked.collect()} == expected


def test_auc_does_not_depend_on_partitioning(scored):
    for parts in (1, 5):
        assert evaluation.auc_exact(scored.repartition(parts)).collect()[0].auc == pytest.approx(91.5 / 112, abs=1e-12)
