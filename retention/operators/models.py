"""Churn classifiers: one MLlib pipeline of feature assembly, scaling and a
classifier, fitted, scored, saved and loaded as a unit.

Saving the scaler with the classifier means scoring never refits scaling on
the batch being scored, so a customer's score is the same alone or in any
batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import FEATURES
from retention.operators.features import feature_stages

# Fixed seed so a forest is reproducible for the same data and partitioning.
SEED = 20200121

# Production forest settings.
PRODUCTION_FOREST = {"num_trees": 30, "max_depth": 10, "max_bins": 32, "min_instances_per_node": 10}


def forest_classifier(num_trees: int = 30, max_depth: int = 10, max_bins: int = 32,
                      min_instances_per_node: int = 10, seed: int = SEED) -> RandomForestClassifier:
    """Random forest with Gini impurity, no subsampling of rows and the
    square-root feature subset at each split."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        maxBins=max_bins, minInstancesPerNode=min_instances_per_node, impurity="gini",
        subsamplingRate=1.0, featureSubsetStrategy="sqrt", seed=seed,
        cacheNodeIds=True, maxMemoryInMB=512)


def logistic_classifier(max_iter: int = 100, reg_param: float = 0.0,
                        elastic_net_param: float = 0.0) -> LogisticRegression:
    """Binomial logistic regression with an intercept and an elastic-net
    penalty (none by default)."""
    return LogisticRegression(featuresCol="features", labelCol="label", family="binomial",
                              fitIntercept=True, maxIter=max_iter, regParam=reg_param,
                              elasticNetParam=elastic_net_param)


def churn_pipeline(classifier, features=FEATURES) -> Pipeline:
    """Assembler, scaler (sample standard deviation, no centring) and
    classifier as one pipeline."""
    return Pipeline(stages=feature_stages(features) + [classifier])


def training_frame(clean: DataFrame, features=FEATURES) -> DataFrame:
    """The columns a fit needs: id, features and the label as a double."""
    return clean.select("customer_id", *features, F.col("churn").cast("double").alias("label"))


#: One task trains on each partition of the training rows: few rows are dealt
#: to this many, and more rows to more, with about this many in each.  At each
#: level of a forest, every partition sends the class counts of all nodes, so
#: partitions must be large for the counts to stay small beside the rows.
TRAINING_PARTITIONS = 16
PARTITION_ROWS = 1_000_000


def training_partitions(rows: int, least: int = TRAINING_PARTITIONS) -> int:
    """Partitions for a number of training rows, whatever the cluster."""
    return max(least, -(-rows // PARTITION_ROWS))


def fit_churn_model(clean: DataFrame, classifier, features=FEATURES) -> PipelineModel:
    """Fit scaling and the classifier on clean labelled rows, which are read
    twice and so should be stored.  They are dealt out once for all passes.

    Sampling depends on how rows are dealt into partitions and on their order.
    Both are fixed here, so the same rows and seed give the same model on any
    number of cores and for any layout of the input files.
    """
    partitions = training_partitions(clean.count())
    data = training_frame(clean, features).repartition(partitions, "customer_id").sortWithinPartitions("customer_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return churn_pipeline(classifier, features).fit(data)
    finally:
        data.unpersist()


def score_customers(model: PipelineModel, customers: DataFrame, cutoff: float = 0.5,
                    keep=("customer_id",)) -> DataFrame:
    """Append probability [P(stay), P(churn)] as an array, score = P(churn)
    and prediction = 1.0 when score > cutoff."""
    scored = model.transform(customers)
    prob = vector_to_array("probability")
    return scored.select(*keep, prob.alias("probability"), F.get(prob, 1).alias("score"),
                         F.when(F.get(prob, 1) > F.lit(cutoff), F.lit(1.0)).otherwise(F.lit(0.0))
                         .alias("prediction"))


def save_model(model: PipelineModel, path: str, overwrite: bool = True) -> None:
    """Persist the whole pipeline (scaler included)."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Restore a saved pipeline, for either classifier."""
    return PipelineModel.load(path)


def feature_importances(spark: SparkSession, model: PipelineModel, features=FEATURES) -> DataFrame:
    """Impurity importance per named feature from a fitted forest pipeline;
    the values are normalised by MLlib to sum to 1.  The result has one row
    per feature, read from model metadata, not from data."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame([(name, float(v)) for name, v in zip(features, values)],
                                 "feature string, importance double")
