"""Calibration of predicted click-through rates against observed rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.ml.metrics import rmse
from tallyframe.operators.ranking import with_rank
from tallyframe.plans.ctr.model import LABEL, usable


def calibration_by_decile(predictions: DataFrame, observed: DataFrame) -> DataFrame:
    """Compute mean prediction, mean observed CTR and RMSE per decile of valid ads, ranked by prediction and ID."""
    joined = (
        usable(observed)
        .select("ad_id", LABEL)
        .join(predictions.dropna(subset="prediction"), "ad_id")
    )
    ranked, ad_count = with_rank(joined, [F.col("prediction"), F.col("ad_id")], "rank")
    decile = (
        (F.expr(f"10 * rank DIV {max(ad_count, 1)}") + 1).cast("int").alias("tenth")
    )
    return (
        ranked.groupBy(decile)
        .agg(
            F.count("*").alias("ads"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(LABEL).alias("mean_ctr"),
            rmse(LABEL).alias("rmse"),
        )
        .orderBy("tenth")
    )
