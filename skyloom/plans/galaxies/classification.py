"""Predict missing types for stored galaxies with a sparse naive Bayes model stored as a table.

Types are free text, so the number of classes is unbounded. The model has a row only where a token
is predictive of a type, and prediction is a join on the token.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyloom.operators.distribution import salted_join, ensure_parallelism
from skyloom.plans.galaxies.rules import DISTANCE_COLUMNS
from skyloom.sources.folders import Folder
from skyloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Pseudocount that shrinks each token's class distribution towards the class priors.
SMOOTHING = 2.0
# A token is predictive of a type that has this fraction of its rows, or a count this many standard deviations above chance.
SIGNIFICANCE_FRACTION = 0.05
SIGNIFICANCE_Z_SCORE = 3.0
# Every galaxy has this token, which makes the majority class the default prediction.
ANY_TOKEN = ""
SPLIT_ROLE_EXPR = """
    CASE WHEN type_of_galaxy IS NULL THEN 'unlabelled'
         WHEN left(md5(name), 1) IN ('0', '1', '2', '3') THEN 'test'
         ELSE 'train' END"""


class TypePrediction(NamedTuple):
    """Every galaxy with its ``role`` and ``predicted_type``, and the accuracy on the test set."""

    predictions: DataFrame
    test_accuracy: float | None


def _tokens(galaxies: DataFrame, passthrough_expr: str) -> DataFrame:
    """Tokenize each galaxy into its description's distinct words and a log-scale bucket for each distance."""
    words = r"array_distinct(regexp_extract_all(lower(coalesce(characteristics, '')), r'[\p{L}\p{N}]+', 0))"
    distance_buckets = [
        f"concat('{name}:', nvl(floor(2 * log2({name})), -1))"
        for name in DISTANCE_COLUMNS
    ]
    tokens = f"concat({words}, array('{ANY_TOKEN}', {', '.join(distance_buckets)}))"
    return ensure_parallelism(galaxies).selectExpr(
        passthrough_expr, f"explode({tokens}) AS token"
    )


def _fit(train_df: DataFrame) -> DataFrame:
    """Return the log ``prior`` of each class (``kind``) and the log ``lift`` that a ``token`` gives it.

    Both are fixed-point integers scaled by 1e6, so sums and ties do not depend on row order.
    """
    counts = materialize(
        _tokens(train_df, "type_of_galaxy AS kind").groupBy("token", "kind").count()
    )
    class_counts = counts.filter(F.col("token") == ANY_TOKEN)
    total, majority_class = class_counts.selectExpr(
        "sum(count)", "min(struct(-count, kind)).kind"
    ).first()
    priors = class_counts.select("kind", (F.col("count") / F.lit(total)).alias("share"))
    token_counts = counts.groupBy("token").agg(F.sum("count").alias("uses"))
    pairs = salted_join(
        salted_join(counts, priors, "kind", salt_by="token"),
        token_counts,
        "token",
        salt_by="kind",
    )

    z_score = F.expr("(count - uses * share) / sqrt(uses * share)")
    is_frequent = F.col("count") >= SIGNIFICANCE_FRACTION * F.col("uses")
    is_predictive = (F.col("token") != ANY_TOKEN) & (
        is_frequent & (z_score > 0) | (z_score >= SIGNIFICANCE_Z_SCORE)
    )
    is_default = (F.col("token") == ANY_TOKEN) & (
        F.col("kind") == F.lit(majority_class)
    )
    return pairs.filter(is_predictive | is_default).selectExpr(
        "token",
        "kind",
        "bigint(1e6 * ln(share)) AS prior",
        f"bigint(1e6 * ln((count / share + {SMOOTHING}) / (uses + {SMOOTHING}))) AS lift",
    )


def predict_types(galaxies: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_type`` column using a trained model; ties go to the first type by name."""
    token_scores = salted_join(
        _tokens(galaxies, "name"), model, "token", salt_by="name"
    )
    scores = token_scores.groupBy("name", "kind").agg(
        F.expr("max(prior) + sum(lift) AS score")
    )
    predictions = scores.groupBy("name").agg(
        F.expr("min(struct(-score, kind)).kind AS predicted_type")
    )
    return galaxies.join(predictions, "name", "left").select(
        *galaxies.columns, "predicted_type"
    )


def load_type_model(spark: SparkSession, model_path: str) -> DataFrame:
    return spark.read.parquet(
        (Folder(spark, model_path).current_version() / "model").path
    )


def train_type_model(galaxies: DataFrame, model_path: str) -> TypePrediction:
    """Train and evaluate on a 75/25 split of the labelled rows, then publish the model with its accuracy."""
    spark = galaxies.sparkSession
    split_df = galaxies.withColumn("role", F.expr(SPLIT_ROLE_EXPR))
    with Folder(spark, model_path).new_version() as version:
        _fit(split_df.filter("role = 'train'")).write.parquet((version / "model").path)
        predicted_df = predict_types(
            split_df, spark.read.parquet((version / "model").path)
        )
        predictions = materialize(
            predicted_df.select("name", "role", "type_of_galaxy", "predicted_type")
        )
        test_df = predictions.filter("role = 'test'")
        test_rows, accuracy = test_df.selectExpr(
            "count(*)", "avg(int(predicted_type <=> type_of_galaxy))"
        ).first()
        version.write_json(
            "accuracy.json", {"test_rows": test_rows, "test_accuracy": accuracy}
        )
    logger.info("galaxy type model: accuracy %s on %d test rows", accuracy, test_rows)
    return TypePrediction(predictions, accuracy)
