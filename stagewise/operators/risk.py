"""How likely an order is to breach its SLA, learned from past shipments.

Only what is known at receipt is used: the header's priority, team, region and
category. Past shipments are first counted by these values, so training works on a
few weighted rows however many shipments there are. Values are hashed into features;
null and unseen ones add nothing, which leaves the rate of what is known.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.session import output_dir

SIGNALS = ("priority", "fulfillment_team", "region", "product_category")
FEATURES = 1 << 12


def _signals() -> list[Column]:
    """The header's values, and priority and team together, since a slow team breaks short limits first."""
    return [*map(F.col, SIGNALS), F.concat("priority", F.lit(" / "), "fulfillment_team").alias("tier_of_team")]


def learn_breach_risk(shipped: DataFrame) -> PipelineModel:
    """Fit a model to past shipments, given with their header columns and ``sla_breached`` (0 or 1; null rows are left out).

    One half of an order with each outcome and no known values is added, so the model also exists without any past.
    A fitted model holds on to its session, which Spark cannot send to tasks once any job of the session has observed
    its rows. The model is therefore stored and read back, which leaves only what was learned.
    """
    signals = _signals()
    # As many rows as the values have combinations, whatever the number of shipments.
    counted = shipped.where("sla_breached is not null").groupBy(F.col("sla_breached").cast("double").alias("label"), *signals).agg(
        F.count("*").cast("double").alias("weight")).coalesce(1)
    prior = shipped.sparkSession.createDataFrame([(0.0, 0.5), (1.0, 0.5)], "label double, weight double")
    names = [*SIGNALS, "tier_of_team"]
    fitted = Pipeline(stages=[
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=FEATURES),
        LogisticRegression(weightCol="weight", regParam=1e-5, standardization=False, maxIter=50),
    ]).fit(counted.unionByName(prior.coalesce(1), allowMissingColumns=True).coalesce(1))
    path = output_dir(shipped.sparkSession, "breach_model")
    fitted.save(path)
    return PipelineModel.load(path)


def breach_probability(orders: DataFrame, model: PipelineModel) -> DataFrame:
    """``orders`` with ``breach_probability``, from their header columns alone."""
    scored = model.transform(orders.select(F.struct(*orders.columns).alias("order"), *[F.col(s) for s in SIGNALS]).select("order", *_signals()))
    return scored.select("order.*", vector_to_array("probability")[1].alias("breach_probability"))
