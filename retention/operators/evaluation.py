"""Classifier evaluation over scored rows ``(group..., id, score, label)``.

Counts at every threshold come from one aggregation pass with a pair of
``count_if`` per threshold, partial on the map side; only the small per-model
tables that result (thresholds x models) go through windows.  The exact ROC
area accumulates over distinct scores by ranges, so no model's rows have to
meet in one task.  The binned area never sorts rows at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import ANCHOR_MODEL
from retention.functions.columns import predicted_class, round2, safe_ratio
from retention.operators.running import running_totals
from retention.session import materialize

SWEEP_STEPS = 10
SWEEP_DENOMINATOR = 20


def sweep_thresholds(steps: int = SWEEP_STEPS, denominator: int = SWEEP_DENOMINATOR):
    """The sweep grid as (i, i / denominator); division keeps 3/20 == 0.15."""
    return [(i, i / denominator) for i in range(steps + 1)]


def confusion_counts(scored: DataFrame, thresholds: Sequence[tuple[int, float]],
                     group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """tp, fp, fn, tn per group at each threshold, plus n and p.

    Prediction is positive when score > threshold, strictly.  One pass: the
    aggregate holds two counters per threshold.
    """
    groups = list(group_cols)
    positive = F.col("label") == 1
    negative = F.col("label") == 0
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("p"),
            F.count_if(negative).alias("q")]
    for j, (_, t) in enumerate(thresholds):
        above = F.col("score") > F.lit(t)
        aggs.append(F.count_if(above & positive).alias(f"tp{j}"))
        aggs.append(F.count_if(above & negative).alias(f"fp{j}"))
    wide = scored.groupBy(*groups).agg(*aggs)
    points = F.array(*[F.struct(F.lit(i).cast("int").alias("i"), F.lit(t).cast("double").alias("threshold"),
                                F.col(f"tp{j}").alias("tp"), F.col(f"fp{j}").alias("fp"))
                       for j, (i, t) in enumerate(thresholds)])
    return (wide.select(*groups, "n", "p", "q", F.inline(points))
            .withColumn("fn", F.col("p") - F.col("tp"))
            .withColumn("tn", F.col("q") - F.col("fp"))
            .drop("q"))


def _sweep_metrics(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = F.when(tp + fp == 0, F.lit(1.0)).otherwise(safe_ratio(tp, tp + fp))
    recall = safe_ratio(tp, tp + fn)
    f1 = (F.when(precision.isNull() | recall.isNull(), F.lit(None).cast("double"))
          .when(precision + recall == 0, F.lit(0.0))
          .otherwise(F.lit(2.0) * precision * recall / (precision + recall)))
    return counts.select(
        "*",
        safe_ratio(tp + tn, F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        recall.alias("tpr"),
        safe_ratio(tn, tn + fp).alias("tnr"),
        safe_ratio(fp, tn + fp).alias("fpr"),
    )


SWEEP_COLUMNS = ("model_name", "i", "threshold", "tp", "fp", "fn", "tn", "accuracy",
                 "precision", "recall", "f1", "tpr", "tnr", "fpr")


def threshold_sweep(scored: DataFrame, thresholds=None, keep_totals: bool = False) -> DataFrame:
    """Accuracy, precision, recall, F1, TPR, TNR and FPR per model and threshold.

    Precision is 1 when nothing is predicted positive and F1 is 0 when
    precision + recall is 0; other zero denominators give NULL.
    """
    thresholds = thresholds or sweep_thresholds()
    swept = _sweep_metrics(confusion_counts(scored, thresholds))
    cols = list(SWEEP_COLUMNS) + (["n", "p"] if keep_totals else [])
    return swept.select(*cols)


def apply_threshold(scored: DataFrame, cutoff: float) -> DataFrame:
    """Predicted class at ``cutoff`` for every scored row."""
    return scored.withColumn("prediction", predicted_class("score", cutoff))


def _flag(condition):
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def outcome_flags(scored: DataFrame, cutoff: float) -> DataFrame:
    """Four 0/1 columns marking each row TP, FP, FN or TN at ``cutoff``."""
    pred = F.col("score") > F.lit(cutoff)
    pos = F.col("label") == 1
    neg = F.col("label") == 0
    return scored.select("model_name", "customer_id",
                         _flag(pred & pos).alias("tp"), _flag(pred & neg).alias("fp"),
                         _flag(~pred & pos).alias("fn"), _flag(~pred & neg).alias("tn"))


def confusion_matrix(scored: DataFrame, cutoff: float) -> DataFrame:
    """tp, fp, fn, tn per model at ``cutoff``, in one aggregation."""
    return (confusion_counts(scored, [(0, cutoff)])
            .select("model_name", "tp", "fp", "fn", "tn"))




def auc_exact(scored: DataFrame, group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Exact ROC area per group with ties counted one half: the share of
    (churner, non-churner) pairs ordered correctly.  NULL when a group has
    a single class.

    Rows are first reduced to distinct scores per group (partial on the map
    side, so a score shared by a third of the rows collapses early); running
    totals over these give the negatives below each score.
    """
    groups = list(group_cols)
    distinct = materialize(scored.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1).alias("__pos"),
        F.count_if(F.col("label") == 0).alias("__neg")))
    # Twice the negatives below, and each tied one once.
    below = F.lit(2) * F.col("__neg_to") - F.col("__neg")
    pairs = running_totals(distinct, groups, "score", ["__neg"]).withColumn(
        "__twice", F.col("__pos").cast("decimal(38,0)") * below.cast("decimal(38,0)"))
    per_group = pairs.groupBy(*groups).agg(
        F.sum("__twice").cast("decimal(38,0)").alias("__twice"),
        F.sum("__pos").cast("long").alias("churners"),
        F.sum(F.col("__pos") + F.col("__neg")).cast("long").alias("n"))
    p, n = F.col("churners"), F.col("n")
    auc = F.when((p > 0) & (p < n), F.col("__twice").cast("double")
                 / (F.lit(2.0) * p.cast("double") * (n - p).cast("double")))
    return per_group.select(*groups, "n", "churners", auc.alias("auc"))


def auc_difference(scored: DataFrame, one: str, other: str) -> DataFrame:
    """Whether model ``one`` ranks churners better than ``other`` on the
    customers that both scored, or whether the gap may be chance.

    A customer's placement is the share of the opposite class that a model
    ranks correctly against it, ties counted half.  The placements' variances
    give the standard error of the difference of the two areas and its 95%
    interval (DeLong's method).  One row; see the column names.
    """
    score = lambda model: F.max(F.when(F.col("model_name") == model, F.col("score")))
    both = materialize(scored.filter(F.col("model_name").isin(one, other)).groupBy("customer_id").agg(
        score(one).alias("one"), score(other).alias("other"), F.max("label").alias("label")).filter("one is not null and other is not null"))
    placed = both
    for side in ("one", "other"):
        counts = materialize(both.groupBy(F.lit(side).alias("side"), F.col(side).alias("score")).agg(
            F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
        total = running_totals(counts, ["side"], "score", ["pos", "neg"])
        lower = safe_ratio(F.col("neg_to") - F.col("neg") / 2, F.col("neg_all"))
        higher = safe_ratio(F.col("pos_all") - F.col("pos_to") + F.col("pos") / 2, F.col("pos_all"))
        places = total.select(F.col("score").alias(side), lower.alias(f"{side}_lower"), higher.alias(f"{side}_higher"))
        placed = placed.join(places, side)
    churned, stayed = F.col("label") == 1, F.col("label") == 0
    spread = lambda rows, name: F.var_samp(F.when(rows, F.col(f"one_{name}") - F.col(f"other_{name}")))
    found = placed.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(churned).alias("churners"),
        F.avg(F.when(churned, F.col("one_lower"))).alias("auc_one"), F.avg(F.when(churned, F.col("other_lower"))).alias("auc_other"),
        spread(churned, "lower").alias("a"), spread(stayed, "higher").alias("b"))
    error = F.sqrt(safe_ratio(F.col("a"), F.col("churners")) + safe_ratio(F.col("b"), F.col("customers") - F.col("churners")))
    return (found.withColumns({"difference": F.col("auc_one") - F.col("auc_other"), "std_error": error})
            .withColumns({"low": F.col("difference") - 1.96 * F.col("std_error"), "high": F.col("difference") + 1.96 * F.col("std_error")})
            .select("customers", "churners", "auc_one", "auc_other", "difference", "std_error", "low", "high"))


def auc_hard_label(scored: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """AUC of the 0/1 prediction at ``cutoff``: the mean of TPR and TNR."""
    counts = confusion_counts(scored, [(0, cutoff)])
    single_class = (F.col("p") == 0) | (F.col("p") == F.col("n"))
    tpr = F.when(~single_class, safe_ratio(F.col("tp"), F.col("p")))
    tnr = F.when(~single_class, safe_ratio(F.col("tn"), F.col("n") - F.col("p")))
    return counts.select("model_name", tpr.alias("tpr"), tnr.alias("tnr"),
                         ((tpr + tnr) / F.lit(2.0)).alias("auc"))


# Resolution of the score grid that bounds the per-model table of the binned
# ROC area.
AUC_GRID_CELLS = 1 << 20


def auc_binned(scored: DataFrame, num_bins: int = 1000, cells: int = AUC_GRID_CELLS,
               group_cols: Sequence[str] = ("model_name",)) -> DataFrame:
    """Approximate ROC area per group from a curve of at most ``num_bins``
    points, without sorting the rows.

    1. per group: score range, N and P (one row per group, broadcast);
    2. count positives and negatives per cell of a ``cells``-wide grid over
       that range (partial aggregation; at most ``cells`` rows per group);
    3. cumulative counts over the cells (a window over that bounded table)
       cut them into ``num_bins`` bins of about N / num_bins rows each;
    4. the area over the bins, pairs inside one bin counted one half.

    A bin holds about N / num_bins rows, so at most that share of pairs is
    approximated; n and churners are exact.
    """
    groups = list(group_cols)
    bounds = scored.groupBy(*groups).agg(
        F.min("score").alias("__lo"), F.max("score").alias("__hi"),
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("churners"))
    span = F.col("__hi") - F.col("__lo")
    cell = F.when(span > 0, F.least(F.floor((F.col("score") - F.col("__lo")) / span * F.lit(cells)),
                                    F.lit(cells - 1))).otherwise(F.lit(0)).cast("long")
    per_cell = (scored.join(F.broadcast(bounds), groups)
                .groupBy(*groups, cell.alias("__cell"), "n", "churners")
                .agg(F.count_if(F.col("label") == 1).alias("__pos"),
                     F.count_if(F.col("label") == 0).alias("__neg")))
    before = F.coalesce(F.sum(F.col("__pos") + F.col("__neg")).over(
        Window.partitionBy(*groups).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    binned = (per_cell.withColumn("__bin", F.floor(before * F.lit(num_bins) / F.col("n")).cast("long"))
              .groupBy(*groups, "__bin", "n", "churners")
              .agg(F.sum("__pos").alias("__pos"), F.sum("__neg").alias("__neg")))
    below = F.coalesce(F.sum("__neg").over(
        Window.partitionBy(*groups).orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    pairs = binned.select(*groups, "n", "churners",
                          (F.col("__pos").cast("double") * (below.cast("double") + F.col("__neg") / F.lit(2.0)))
                          .alias("__pairs"))
    per_group = pairs.groupBy(*groups, "n", "churners").agg(F.sum("__pairs").alias("__pairs"))
    p, n = F.col("churners"), F.col("n")
    auc = F.when((p > 0) & (p < n), F.col("__pairs") / (p.cast("double") * (n - p).cast("double")))
    return per_group.select(*groups, n.cast("long").alias("n"), p.cast("long").alias("churners"),
                            auc.alias("auc"))


def select_cutoff(sweep: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per model, the sweep threshold just before sensitivity and
    specificity first cross.

    s[i] = sign(tp (N - P) - tn P) in exact decimal; the cutoff index is the
    smallest i with s[i] != s[i + 1].  NULL when there is no such i or the
    model has a single class.  ``sweep`` must carry n and p.
    """
    p = F.col("p").cast("decimal(38,0)")
    q = (F.col("n") - F.col("p")).cast("decimal(38,0)")
    sign = F.signum((F.col("tp").cast("decimal(38,0)") * q - F.col("tn").cast("decimal(38,0)") * p)
                    .cast("double"))
    w = Window.partitionBy("model_name").orderBy("i")
    marked = sweep.select("model_name", "i", "threshold", "n", "p", sign.alias("s"),
                          F.lead(sign).over(w).alias("s_next"))
    single_class = (F.col("p") == 0) | (F.col("p") == F.col("n"))
    crossing = (marked.filter(F.col("s_next").isNotNull() & (F.col("s") != F.col("s_next"))
                              & ~single_class)
                .groupBy("model_name").agg(F.min("i").alias("i")))
    models = sweep.select("model_name").distinct()
    return (models.join(crossing, "model_name", "left")
            .select("model_name", F.col("i").cast("int").alias("i"),
                    (F.col("i") / F.lit(float(SWEEP_DENOMINATOR))).alias("cutoff")))


def anchor_cutoff_rows(sweep: DataFrame, cutoffs: DataFrame, anchor: str = ANCHOR_MODEL) -> DataFrame:
    """Each model's sweep row at the anchor model's cutoff index.

    One row per model; metric columns are NULL when the anchor has no
    cutoff.  The anchor index is spread over the per-model cutoff table (one
    row per model) with an unpartitioned window, which is bounded by the
    number of models, not by the data.
    """
    anchor_i = F.max(F.when(F.col("model_name") == anchor, F.col("i"))).over(Window.partitionBy())
    per_model = cutoffs.select("model_name", anchor_i.alias("anchor_i"))
    at = sweep.withColumnRenamed("model_name", "m")
    joined = per_model.join(at, (per_model["model_name"] == at["m"]) & (per_model["anchor_i"] == at["i"]),
                            "left")
    return joined.drop("m", "i").withColumn(
        "threshold", F.col("anchor_i") / F.lit(float(SWEEP_DENOMINATOR)))


def operating_point(sweep: DataFrame, cutoffs: DataFrame, anchor: str = ANCHOR_MODEL) -> DataFrame:
    """TPR, FPR, precision and recall of every model at the anchor's cutoff."""
    return anchor_cutoff_rows(sweep, cutoffs, anchor).select(
        "model_name", "threshold", "tpr", "fpr", "precision", "recall")


def model_scorecard(sweep: DataFrame, cutoffs: DataFrame, aucs: DataFrame,
                    anchor: str = ANCHOR_MODEL) -> DataFrame:
    """Threshold, accuracy, precision, recall, F1 and AUC to two places, every
    model evaluated at the anchor model's cutoff."""
    rows = anchor_cutoff_rows(sweep, cutoffs, anchor).join(
        aucs.select("model_name", "auc"), "model_name", "left")
    return rows.select("model_name", *[round2(F.col(c)).alias(c) for c in
                                       ("threshold", "accuracy", "precision", "recall", "f1", "auc")])


def roc_curve(scored: DataFrame) -> DataFrame:
    """(FPR, TPR) per model at the sweep thresholds plus -1 (every row
    positive, the point (1, 1)) and 1 (none positive, the point (0, 0))."""
    grid = [(-1, -1.0)] + sweep_thresholds() + [(SWEEP_STEPS + 1, 1.0)]
    counts = confusion_counts(scored, grid)
    return counts.select("model_name", "threshold",
                         safe_ratio(F.col("fp"), F.col("n") - F.col("p")).alias("fpr"),
                         safe_ratio(F.col("tp"), F.col("p")).alias("tpr"))


def pr_curve(scored: DataFrame, anchor: str = ANCHOR_MODEL) -> DataFrame:
    """(recall, precision) per model at the sweep thresholds; the anchor
    model also gets threshold 1, where nothing is predicted positive."""
    grid = sweep_thresholds() + [(SWEEP_STEPS + 1, 1.0)]
    counts = confusion_counts(scored, grid)
    keep = (F.col("i") <= SWEEP_STEPS) | (F.col("model_name") == anchor)
    precision = F.when(F.col("tp") + F.col("fp") == 0, F.lit(1.0)).otherwise(
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")))
    return counts.filter(keep).select("model_name", "threshold",
                                      safe_ratio(F.col("tp"), F.col("p")).alias("recall"),
                                      precision.alias("precision"))


METRIC_SERIES = (("sensitivity", "tpr"), ("specificity", "tnr"), ("precision", "precision"),
                 ("recall", "recall"), ("f1", "f1"))


def metric_by_threshold(sweep: DataFrame) -> DataFrame:
    """Sweep metrics as long series: one row per model, threshold and metric."""
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), F.col(src).alias("value"))
                      for name, src in METRIC_SERIES])
    return sweep.select("model_name", "threshold", F.inline(pairs))
