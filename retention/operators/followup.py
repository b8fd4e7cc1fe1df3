"""What happens to scored customers afterwards: who was missed, who stays, what
contacting them changes and what money is at stake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.functions.columns import MICROS_PER_DAY, safe_ratio
from retention.functions.text import loose_key_udf

SCORE_BANDS = 10


def scoring_gaps(arrivals: DataFrame, score_log: DataFrame) -> DataFrame:
    """New customers without a usable score, for each model in the log: failed
    attempts, the last of them, and whether the customer can be scored.

    The models' names are the only rows that reach the driver.
    """
    models = [F.lit(r.model_name) for r in score_log.select("model_name").distinct().collect()]
    wanted = arrivals.select("customer_id", F.col("valid").alias("scorable"),
                             F.explode(F.array(*models).cast("array<string>")).alias("model_name"))
    tried = score_log.groupBy("model_name", "customer_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max("scored_at").alias("last_attempt"),
        F.count("probability").alias("successes"))
    return (wanted.join(tried, ["model_name", "customer_id"], "left")
            .filter(F.coalesce("successes", F.lit(0)) == 0)
            .select("model_name", "customer_id", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    "last_attempt", "scorable"))


def retention_curve(arrivals: DataFrame, outcomes: DataFrame, segment: str = "account_manager") -> DataFrame:
    """Kaplan-Meier estimate per segment: the share of customers still there
    after each number of days on which some left.  Those who had not left when
    last observed count as at risk until that day.

    Customers are counted per day first, so the windows run over one row per
    segment and day.
    """
    span = F.unix_micros("observed_at") - F.unix_micros("arrived_at")
    day = F.greatest(F.floor(span / F.lit(MICROS_PER_DAY)), F.lit(0)).cast("int")
    days = (arrivals.select("customer_id", segment, "arrived_at").join(outcomes, "customer_id")
            .groupBy(segment, day.alias("day"))
            .agg(F.count(F.lit(1)).alias("last_seen"), F.count_if(F.col("label") == 1).alias("churners")))
    by_day = Window.partitionBy(segment).orderBy("day")
    at_risk = F.sum("last_seen").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stayed = F.lit(1.0) - F.col("churners") / F.col("at_risk")
    return (days.withColumn("at_risk", at_risk).filter("churners > 0")
            .select(segment, "day", "at_risk", "churners",
                    F.product(stayed).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                    .alias("retained")))


def uplift_of_contact(targets: DataFrame, arrivals: DataFrame, outcomes: DataFrame,
                      contacts: DataFrame) -> DataFrame:
    """Churn of contacted and uncontacted customers of the target lists, within
    bands of similar scores and over all bands (null band).

    A contact counts between the customer's arrival and the observed outcome.
    The overall uplift weighs each band's by its contacted customers, so that
    riskier customers being contacted more often does not blur it.
    """
    listed = (targets.select("customer_id", "score").join(outcomes, "customer_id")
              .join(arrivals.select("customer_id", "arrived_at"), "customer_id"))
    reached = (contacts.join(listed, "customer_id")
               .filter((F.col("contacted_at") >= F.col("arrived_at")) & (F.col("contacted_at") < F.col("observed_at")))
               .select("customer_id").distinct().withColumn("reached", F.lit(True)))
    band = F.least(F.floor(F.col("score") * F.lit(SCORE_BANDS)), F.lit(SCORE_BANDS - 1)).cast("int")
    was_reached = F.col("reached").isNotNull()
    churned = F.col("label") == 1
    bands = (listed.join(reached, "customer_id", "left").groupBy(band.alias("band"))
             .agg(F.count_if(was_reached).alias("contacted"), F.count_if(~was_reached).alias("uncontacted"),
                  F.count_if(was_reached & churned).alias("c"), F.count_if(~was_reached & churned).alias("u")))

    def rates(counts: DataFrame) -> DataFrame:
        return (counts.withColumn("contacted_churn", safe_ratio(F.col("c"), F.col("contacted")))
                .withColumn("uncontacted_churn", safe_ratio(F.col("u"), F.col("uncontacted"))))

    columns = ["band", "contacted", "uncontacted", "contacted_churn", "uncontacted_churn", "uplift"]
    bands = rates(bands).withColumn("uplift", F.col("uncontacted_churn") - F.col("contacted_churn"))
    weight = F.when(F.col("uplift").isNotNull(), F.col("contacted"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("contacted", "uncontacted", "c", "u")]
    overall = rates(bands.agg(*totals, safe_ratio(F.sum(F.col("uplift") * weight), F.sum(weight)).alias("uplift"))
                    .withColumn("band", F.lit(None).cast("int")))
    return bands.select(*columns).unionByName(overall.select(*columns))


def purchases_at_risk(arrivals: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers and purchases that each loosely matched company is expected to
    lose, given one current score per customer.

    Sums are taken per company as written first; the loose key is computed
    once for each spelling.  Missing amounts are left out of the money columns.
    """
    amount = F.when(~F.isnan("total_purchase"), F.col("total_purchase"))
    sums = ("expected_churners", "purchases", "at_risk")
    per_name = (arrivals.filter(F.col("company").isNotNull()).select("customer_id", "company", amount.alias("amount"))
                .join(scores.select("customer_id", "score"), "customer_id").groupBy("company")
                .agg(F.count(F.lit(1)).alias("customers"), F.sum("score").alias("expected_churners"),
                     F.sum("amount").alias("purchases"), F.sum(F.col("score") * F.col("amount")).alias("at_risk")))
    return (per_name.groupBy(loose_key_udf("company").alias("company_key"))
            .agg(F.sum("customers").alias("customers"), *[F.sum(c).alias(c) for c in sums]))


def _distinct_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.groupBy("customer_id", "contacted_at").agg(F.max("channel").alias("channel"))


def scores_at_contact(contacts: DataFrame, score_log: DataFrame) -> DataFrame:
    """For each contact and each model in the log, the customer's latest score
    at that time (the largest, where several were written at once).

    Contacts and scores of a customer are put in order once, and each contact
    takes the last score before it, so the work grows with the rows however
    often one customer is contacted and scored.  The models' names are the
    only rows that reach the driver.
    """
    models = [F.lit(r.model_name) for r in score_log.select("model_name").distinct().collect()]
    score = F.get("probability", 1)
    written = (score_log.filter(score.isNotNull()).groupBy("customer_id", "model_name", "scored_at").agg(F.max(score).alias("score"))
               .select("customer_id", "model_name", F.col("scored_at").alias("at"), F.struct("scored_at", "score").alias("known")))
    asked = (_distinct_contacts(contacts).withColumn("contact", F.struct("contacted_at", "channel"))
             .select("customer_id", F.explode(F.array(*models).cast("array<string>")).alias("model_name"), F.col("contacted_at").alias("at"), "contact"))
    both = written.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id", "model_name").orderBy("at", F.col("contact").isNotNull())
    found = both.withColumn("known", F.last("known", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    return found.filter(F.col("contact").isNotNull()).select(
        "customer_id", "contact.contacted_at", "model_name", "contact.channel", "known.scored_at", "known.score")


def contact_campaigns(contacts: DataFrame, outcomes: DataFrame, days: int = 7) -> DataFrame:
    """Each customer's contacts in campaigns of successive attempts, and what
    the customer did afterwards.

    A contact more than ``days`` times 24 hours after the one before starts a
    new campaign.  ``channels`` are trimmed, in lower case and in order.
    ``churned`` is null unless the current outcome was observed after the last
    attempt.
    """
    by_time = Window.partitionBy("customer_id").orderBy("contacted_at")
    gap = F.unix_micros("contacted_at") - F.lag(F.unix_micros("contacted_at")).over(by_time)
    starts = F.when(gap.isNull() | (gap > days * MICROS_PER_DAY), 1).otherwise(0)
    rows = _distinct_contacts(contacts).withColumn("starts", starts).withColumn("campaign", F.sum("starts").over(by_time).cast("int"))
    channel = F.lower(F.regexp_replace("channel", r"(?U)^\s+|\s+$", ""))
    campaigns = rows.groupBy("customer_id", "campaign").agg(
        F.min("contacted_at").alias("started_at"), F.max("contacted_at").alias("ended_at"), F.count(F.lit(1)).alias("attempts"),
        F.sort_array(F.collect_set(F.when(channel != "", channel))).alias("channels"))
    after = F.when(F.col("observed_at") > F.col("ended_at"), F.col("label")).cast("int").alias("churned")
    return campaigns.join(outcomes, "customer_id", "left").select(*campaigns.columns, after)
