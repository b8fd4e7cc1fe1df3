"""Edge cases of the evaluation, ranking, profiling and feature operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retention.operators import deciles, evaluation, features, profiling, ranking

SCORED = "model_name string, customer_id long, score double, label int"


def test_six_rows_give_ten_deciles(spark):
    rows = [("m", i, 1.0 - i / 10, i % 2) for i in range(1, 7)]
    df = spark.createDataFrame(rows, SCORED)
    got = deciles.decile_counts(deciles.decile_tallies(df)).orderBy("decile").collect()
    assert [r.prefix_rows for r in got] == [0, 1, 1, 2, 3, 3, 4, 4, 5, 6]


def test_fraction_is_exact_in_decimal(spark):
    df = spark.createDataFrame([("m", i, float(i), 0) for i in range(100)], SCORED)
    ranked = ranking.rank_by_risk(df, size_col="n")
    assert deciles.top_fraction(ranked, "0.29").count() == 29


def test_one_row_gives_no_targets(spark):
    df = spark.createDataFrame([("m", 1, 0.9, 1)], SCORED)
    assert deciles.top_fraction(ranking.rank_by_risk(df, size_col="n"), "0.5").count() == 0


def test_nothing_predicted_positive(spark):
    df = spark.createDataFrame([("m", 1, 0.0, 1), ("m", 2, 0.0, 0)], SCORED)
    row = evaluation.threshold_sweep(df).filter("i = 0").collect()[0]
    assert (row.precision, row.recall, row.f1) == (1.0, 0.0, 0.0)


def test_no_churners(spark):
    df = spark.createDataFrame([("m", 1, 0.7, 0), ("m", 2, 0.2, 0)], SCORED)
    sweep = evaluation.threshold_sweep(df).collect()
    assert all(r.recall is None and r.f1 is None for r in sweep)
    gains = deciles.gain_lift(deciles.decile_tallies(df)).collect()
    assert all(r.gain is None and r.lift is None for r in gains)
    assert evaluation.auc_exact(df).collect()[0].auc is None


def test_every_score_above_half_has_no_cutoff(spark):
    df = spark.createDataFrame([("m", 1, 0.9, 1), ("m", 2, 0.8, 0), ("m", 3, 0.6, 0)], SCORED)
    sweep = evaluation.threshold_sweep(df, keep_totals=True)
    row = evaluation.select_cutoff(sweep).collect()[0]
    assert row.i is None and row.cutoff is None


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([(1, 5, 5.0, 5.0, 5), (2, 5, 5.0, 5.0, 5)],
                               "customer_id long, age int, total_purchase double, years double, num_sites int")
    df = df.withColumn("churn", F.lit(1))
    rows = profiling.class_histogram(df).filter("feature = 'age'").orderBy("bin").collect()
    assert rows[0].lower == 4.5 and rows[-1].upper == pytest.approx(5.5)
    assert [r.n for r in rows] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_maximum_falls_in_last_bin(spark):
    df = spark.createDataFrame([(i, i, float(i), float(i), i, 0) for i in range(11)],
                               "customer_id long, age int, total_purchase double, years double, "
                               "num_sites int, churn int")
    rows = profiling.class_histogram(df).filter("feature = 'years'").orderBy("bin").collect()
    assert sum(r.n for r in rows) == 11 and rows[-1].n == 2


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([(i, x, 3.0, 1, 2.0, 7) for i, x in enumerate([1, 2, 3, 6])],
                               "customer_id long, age int, total_purchase double, account_manager int, "
                               "years double, num_sites int")
    rows = features.scale_features(df).orderBy("customer_id").collect()
    assert [round(r.features[0], 4) for r in rows] == [0.4629, 0.9258, 1.3887, 2.7775]
    assert all(r.features[1] == 0.0 for r in rows)


def test_frequency_codes_break_ties_by_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "company string") \
        .withColumn("location", F.lit(None).cast("string"))
    codes = {r.value: r.code for r in features.index_categories(df).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2}


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 2.0, 1.0), (3.0, 2.0, 2.0)], "a double, b double, c double")
    got = {(r.feature_a, r.feature_b): r.corr for r in profiling.correlation_long(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0
    assert got[("b", "b")] is None and got[("a", "b")] is None
    assert got[("a", "c")] == got[("c", "a")]


def test_distributed_rank_with_a_hot_group_matches_brute_force(spark):
    import random
    from collections import defaultdict

    # Made-up scores: group m0 holds over a third of the rows, scores tie often.
    rng = random.Random(3)
    rows = [("m%d" % (i % 3 if i % 7 else 0), i, round(rng.random(), 2)) for i in range(20000)]
    df = spark.createDataFrame(rows, SCORED.replace(", label int", ""))
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4k")
    try:
        got = ranking.rank_by_risk(df, size_col="n", window_limit=0).collect()
    finally:
        spark.conf.set(key, before)
    by_group = defaultdict(list)
    for model, cid, score in rows:
        by_group[model].append((-score, cid))
    want = {}
    for model, keys in by_group.items():
        for r, (_, cid) in enumerate(sorted(keys)):
            want[(model, cid)] = (r + 1, len(keys))
    assert len(got) == len(rows)
    assert all(want[(r.model_name, r.customer_id)] == (r["rank"], r.n) for r in got)
