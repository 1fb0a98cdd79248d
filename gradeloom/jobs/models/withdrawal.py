"""Early prediction of withdrawal risk."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.dates import TERM
from gradeloom.functions.grades import PASS_MARK, is_valid_grade
from gradeloom.functions.text import normalize_code
from gradeloom.operators.dedup import dedup_first
from gradeloom.plans.star import with_term
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import Source, Warehouse, open_warehouse

REGULARISATION = 0.01


def first_term_features(warehouse: Warehouse) -> DataFrame:
    """Return each history's first term, with ``features`` computed from that term only."""
    margin = F.when(is_valid_grade(), F.col("grade") - PASS_MARK)
    features = [
        F.avg(margin),
        F.min(margin),
        F.max(margin),
        F.avg((~F.col("approved")).cast("double")),
        F.avg(F.isnull(margin).cast("double")),
        F.log(F.count("*")),
    ]
    term_features = (
        with_term(warehouse.facts, warehouse)
        .groupBy("academic_history_id", *TERM)
        .agg(F.array(*map(F.zeroifnull, features)).alias("features"))
    )
    return dedup_first(term_features, ["academic_history_id"], TERM)


def predict_withdrawal(
    spark: SparkSession, source: Source, first_test_year: int = 2016
) -> DataFrame:
    """Predict each history's withdrawal risk using logistic regression on first-term features.

    The model is trained on histories that began before ``first_test_year`` and ended in graduation
    or withdrawal. Later histories go in the ``test`` split, and those with neither outcome in ``open``.
    """
    warehouse = open_warehouse(spark, source)
    status = normalize_code("status")
    withdrew = F.when(status.isin("WITHDRAWN", "GRADUATED"), status == "WITHDRAWN")
    split = F.when(F.isnull(withdrew), "open").when(
        F.col("year") < first_test_year, "train"
    )
    examples = materialize(
        first_term_features(warehouse)
        .join(warehouse.histories, "academic_history_id")
        .select(
            "academic_history_id",
            split.otherwise("test").alias("data_split"),
            withdrew.alias("withdrew"),
            "features",
        )
    ).withColumns(
        {
            "vector": array_to_vector(F.col("features")),
            "label": F.col("withdrew").cast("int"),
        }
    )

    train_df = examples.filter(F.col("data_split") == "train")
    train_count, withdrawal_count = train_df.agg(
        F.count("*"), F.count_if("withdrew")
    ).first()
    if 0 < withdrawal_count < train_count:
        # Score with a column expression: the model references the SparkSession, which is no longer
        # serializable once an Observation has been used.
        model = LogisticRegression(featuresCol="vector", regParam=REGULARISATION).fit(
            train_df
        )
        weighted_features = (
            F.col("features")[i] * weight
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        risk = 1 / (1 + F.exp(-sum(weighted_features, F.lit(model.intercept))))
    else:
        # The training set has fewer than two classes, so fall back to the Laplace-smoothed base rate.
        risk = F.lit((withdrawal_count + 1) / (train_count + 2))
    return examples.select(
        "academic_history_id", "data_split", "withdrew", risk.alias("risk")
    )
