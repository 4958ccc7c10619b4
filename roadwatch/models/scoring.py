"""Shared helpers for feature preparation, model training and scoring."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, greatest, least, lit

# Default used to impute missing speeds.
TYPICAL_MPH = 60.0
_MAX_MPH = 140.0


def clip_speed(speed: Column | str, fallback: Column | float = TYPICAL_MPH) -> Column:
    """Fill null speeds with ``fallback`` and clip outliers so that a faulty value can't dominate a feature."""
    return least(greatest(coalesce(speed, lit(fallback)), lit(0.0)), lit(_MAX_MPH))


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble named numeric or boolean expressions into an MLlib vector. Values must be non-null."""
    return array_to_vector(
        array(*(feature.cast("double") for feature in features.values()))
    )


def with_score(
    examples: DataFrame, features: Mapping[str, Column], training_label: Column
) -> DataFrame:
    """Fit a logistic regression on the rows with a non-null label and add its predicted probability as ``score``.

    If the training rows don't include both classes, no model is fitted and every score is 0.5.
    """
    examples = examples.withColumn("_features", feature_vector(features))
    train_df = examples.select(
        "_features", training_label.cast("double").alias("_label")
    ).dropna(subset="_label")
    min_label, max_label = train_df.agg(F.min("_label"), F.max("_label")).first()
    if min_label == max_label:
        return examples.withColumn("score", lit(0.5))
    model = LogisticRegression(
        featuresCol="_features", labelCol="_label", regParam=0.01, maxIter=30
    ).fit(train_df)
    return model.transform(examples).withColumn(
        "score", F.round(vector_to_array("probability")[1], 6)
    )
