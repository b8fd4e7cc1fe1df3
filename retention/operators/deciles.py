"""Decile gain, lift and prefix metrics over ranked scores.

Decile d (1..10) of a model with N rows is the prefix of its k[d] =
floor(d N / 10) riskiest rows, so rank r falls in decile
floor((10 r + N - 1) / N).  Equal-count tiling (``ntile``) gives different
prefixes and is not used.  Rows are ranked with the exact distributed rank;
after one aggregation per (model, decile) every remaining step works on ten
rows per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.columns import percent, round2, safe_ratio
from retention.operators.ranking import rank_by_risk
from retention.session import materialize

DECILES = 10


def _decile_of(rank: str = "rank", size: str = "n"):
    r = F.col(rank).cast("long")
    n = F.col(size).cast("long")
    return ((F.lit(DECILES) * r + n - F.lit(1) - F.pmod(F.lit(DECILES) * r + n - F.lit(1), n)) / n).cast("int")


def decile_tallies(scored: DataFrame, cutoff: float = 0.5, stored: bool = False) -> DataFrame:
    """Per model and decile d = 1..10 (all ten, even for tiny models):
    n, p, prefix_rows and cumulative counts of churners, predicted
    positives and prefix TP/FP/FN at ``cutoff``.  ``stored``: the rows were
    read from storage."""
    ranked = rank_by_risk(scored, size_col="n", stored=stored)
    pred = F.col("score") > F.lit(cutoff)
    pos = F.col("label") == 1
    per_decile = ranked.groupBy("model_name", _decile_of().alias("d")).agg(
        F.max("n").alias("n"),
        F.count_if(pos).alias("churners"),
        F.count_if(pred).alias("predicted"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"))
    per_decile = materialize(per_decile)
    totals = per_decile.groupBy("model_name").agg(
        F.max("n").alias("n"), F.sum("churners").cast("long").alias("p"),
        F.sum("predicted").cast("long").alias("predicted_total"))
    per_decile = per_decile.drop("n")
    grid = totals.select("*", F.explode(F.sequence(F.lit(1), F.lit(DECILES))).alias("d"))
    filled = grid.join(per_decile, ["model_name", "d"], "left").na.fill(
        0, ["churners", "predicted", "tp", "fp", "fn"])
    w = Window.partitionBy("model_name").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "model_name", "d", (F.col("d") * F.lit(DECILES)).cast("int").alias("decile"),
        "n", "p", "predicted_total",
        F.floor(F.col("d").cast("long") * F.col("n") / F.lit(DECILES)).cast("long").alias("prefix_rows"),
        F.col("churners").cast("long").alias("churners"),
        *[F.sum(c).over(w).cast("long").alias(f"cum_{c}") for c in ("churners", "predicted", "tp", "fp", "fn")])


def decile_counts(tallies: DataFrame) -> DataFrame:
    """Churners within each decile and their running total."""
    return tallies.select("model_name", "decile", "prefix_rows",
                          F.col("cum_churners"), "churners")


def decile_churn_rate(tallies: DataFrame) -> DataFrame:
    """Churn % per decile over the nominal decile size N / 10, rounded to two
    places, and the running sum of those rounded percentages (which can
    exceed 100)."""
    pct = round2(percent(F.col("churners"), F.col("n").cast("double") / F.lit(10.0)))
    w = Window.partitionBy("model_name").orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rated = tallies.select("model_name", "decile", pct.alias("churn_pct"), "cum_churners", "n", "p", "d")
    return rated.withColumn("churn_pct_running_sum", F.sum("churn_pct").over(w))


def random_baseline(tallies: DataFrame) -> DataFrame:
    """Expected churners, churn %, gain and lift per decile under random
    targeting; gain and lift are NULL without churners."""
    has_churners = F.col("p") > 0
    return tallies.select(
        "model_name", "decile",
        (F.col("d") * F.col("p") / F.lit(10.0)).alias("expected_churners"),
        round2(percent(F.col("p"), F.col("n"))).alias("churn_pct"),
        F.when(has_churners, (F.col("d") * F.lit(10)).cast("double")).alias("gain"),
        F.when(has_churners, F.lit(1.0)).alias("lift"))


def gain_lift(tallies: DataFrame) -> DataFrame:
    """Share of all churners captured by each decile (gain, %) and the lift
    over random targeting, both rounded to two places; lift is computed
    from the rounded gain."""
    rates = decile_churn_rate(tallies)
    gain = round2(percent(F.col("cum_churners"), F.col("p")))
    return rates.select(
        "model_name", "decile", "cum_churners", "churn_pct", "churn_pct_running_sum",
        gain.alias("gain"),
        round2(gain / (F.col("d") * F.lit(10.0))).alias("lift"),
        (F.col("d") * F.lit(10)).cast("double").alias("random_gain"),
        F.lit(1.0).alias("random_lift"))


def decile_precision_recall(tallies: DataFrame) -> DataFrame:
    """Counting inside each top-d prefix only: actual and predicted capture,
    precision, recall, F1 and lift, unrounded; any zero denominator or NULL
    operand gives NULL."""
    precision = safe_ratio(F.col("cum_tp"), F.col("cum_tp") + F.col("cum_fp"))
    recall = safe_ratio(F.col("cum_tp"), F.col("cum_tp") + F.col("cum_fn"))
    actual = percent(F.col("cum_churners"), F.col("p"))
    return tallies.select(
        "model_name", "decile",
        (F.col("d") * F.col("n") / F.lit(10.0)).alias("customers"),
        actual.alias("actual_capture"),
        percent(F.col("cum_predicted"), F.col("predicted_total")).alias("predicted_capture"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
        (actual / (F.col("d") * F.lit(10.0))).alias("lift"))


def gain_lift_comparison(gains: DataFrame, models=("forest_v3", "logit_v2")) -> DataFrame:
    """Gain and lift of the given models and of random targeting side by
    side per decile 0, 10, ..., 100; decile 0 has zero gain and no lift."""
    spark = gains.sparkSession
    wide = (gains.groupBy("decile").pivot("model_name", list(models))
            .agg(F.first("gain").alias("gain"), F.first("lift").alias("lift")))
    grid = spark.range(0, DECILES + 1).select((F.col("id") * F.lit(10)).cast("int").alias("decile"))
    joined = grid.join(wide, "decile", "left")
    zero = F.col("decile") == 0
    cols = ["decile"]
    for m in models:
        cols.append(F.when(zero, F.lit(0.0)).otherwise(F.col(f"{m}_gain")).alias(f"gain_{m}"))
    cols.append(F.col("decile").cast("double").alias("gain_random"))
    for m in models:
        cols.append(F.when(zero, F.lit(None).cast("double")).otherwise(F.col(f"{m}_lift")).alias(f"lift_{m}"))
    cols.append(F.when(zero, F.lit(None).cast("double")).otherwise(F.lit(1.0)).alias("lift_random"))
    return joined.select(*cols)


def positives_in_top_k(scored: DataFrame, ks=(100, 1000, 10000)) -> DataFrame:
    """Churners among each model's k riskiest rows, for several k."""
    ranked = rank_by_risk(scored, size_col="n")
    pos = F.col("label") == 1
    aggs = [F.max("n").alias("n")] + [F.count_if(pos & (F.col("rank") <= k)).alias(f"c{k}") for k in ks]
    per_model = ranked.groupBy("model_name").agg(*aggs)
    points = F.array(*[F.struct(F.lit(k).cast("int").alias("k"),
                                F.least(F.lit(k).cast("long"), F.col("n")).alias("rows"),
                                F.col(f"c{k}").cast("long").alias("churners")) for k in ks])
    return per_model.select("model_name", F.inline(points))


def top_fraction(ranked: DataFrame, fraction, size_col: str = "n") -> DataFrame:
    """Rows whose rank is within floor(fraction * group size), exact in
    decimal arithmetic (0.29 of 100 keeps 29)."""
    from retention.functions.columns import floor_fraction_of
    return ranked.filter(F.col("rank") <= floor_fraction_of(size_col, fraction))


def calibration_by_decile(scored: DataFrame) -> DataFrame:
    """Per model and risk decile (the rows ranked into it, riskiest first):
    rows, mean score, observed churn rate and their gap.  A well calibrated
    model has mean score close to the observed rate in every decile."""
    ranked = rank_by_risk(scored, size_col="n")
    per_decile = ranked.groupBy("model_name", _decile_of().alias("d")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.count_if(F.col("label") == 1).alias("churners"))
    models = per_decile.select("model_name").distinct()
    grid = models.select("model_name", F.explode(F.sequence(F.lit(1), F.lit(DECILES))).alias("d"))
    filled = grid.join(per_decile, ["model_name", "d"], "left")
    observed = safe_ratio(F.col("churners"), F.col("rows"))
    return filled.select(
        "model_name", (F.col("d") * F.lit(DECILES)).cast("int").alias("decile"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "mean_score", observed.alias("churn_rate"),
        (F.col("mean_score") - observed).alias("gap"))
