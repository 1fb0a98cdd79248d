"""Student profile clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.functions.grades import PASS_MARK
from gradeloom.plans.star import term_grades
from gradeloom.runtime import materialize
from gradeloom.sources.warehouse import Source, open_warehouse

FEATURES = ("mean_grade", "pass_share", "courses_per_term")


def cluster_student_profiles(
    spark: SparkSession, source: Source, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster students by mean grade, pass rate and course load using k-means.

    Features are standardised to have equal weight; constant features are set to zero.
    """
    students = materialize(
        term_grades(open_warehouse(spark, source))
        .groupBy("student_id")
        .agg(
            F.avg("grade").alias("mean_grade"),
            F.avg((F.col("grade") >= PASS_MARK).cast("int")).alias("pass_share"),
            (F.count("*") / F.count_distinct("term")).alias("courses_per_term"),
        )
    )
    feature_stats = students.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return students.withColumn("cluster_no", F.lit(0))
    scaled_features = (
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    features_df = students.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=clusters, seed=seed, predictionCol="cluster_no").fit(features_df)
    return model.transform(features_df).drop("features")
