"""Customer-retention analytics on Spark.

Cleans labelled customer history and new-customer arrivals, builds feature
pipelines, trains and tunes churn classifiers with MLlib, backtests deployed
models against observed outcomes (ROC, threshold sweeps, decile gain and lift)
and produces ranked contact lists, in batch and as Structured Streaming jobs.

Every operator takes and returns Spark DataFrames, so the work stays
distributed: nothing proportional to the data is collected to the driver.
"""

__all__ = ["FEATURES", "ANCHOR_MODEL", "CONFIGURED_CUTOFF", "TARGET_FRACTION"]

# The five model features, in the order the feature vector uses them.
FEATURES = ("age", "total_purchase", "account_manager", "years", "num_sites")

# The deployed model whose cutoff is applied to every model in comparisons.
ANCHOR_MODEL = "forest_v3"

# The configured decision cutoff for churn predictions.
CONFIGURED_CUTOFF = 0.15

# The configured share of ranked customers that goes on a contact list.
TARGET_FRACTION = "0.5"
