"""Regression models for imputing missing catalog values and supporting pair selection."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swathkit.functions import geometry
from swathkit.functions.colors import COHERENCE_SCALE, matches_product_type
from swathkit.functions.values import (
    clamp,
    first_matching_reason,
    positive_or_null,
    is_finite,
)
from swathkit.operators.products import describe_products
from swathkit.operators.stacks import DAYS_PER_YEAR
from swathkit.operators.summary import SCENE_GB
from swathkit.runtime import materialize, with_columns_evaluated_once

# Time constants, in days, of the exponential decay features that model temporal decorrelation.
DECORRELATION_DAYS = (12, 48, 192)
# L2 penalty as an equivalent number of training rows, so it stabilizes small fits and is negligible for large ones.
RIDGE_PENALTY = 0.1


def _assign_split(label_col: str, is_held_out: Column) -> Column:
    return first_matching_reason(
        unlabelled=F.isnull(label_col), test=is_held_out, train=F.lit(True)
    )


def _fit_and_predict(
    df: DataFrame, label: Column, features: Mapping[str, Column], keep_cols: list[str]
) -> DataFrame:
    """Fit a ridge regression on the ``train`` split and add a ``prediction`` to every row (null if the split is empty).

    String features are treated as categorical. Feature hashing needs no pass over the data and handles unseen values.
    With so few features, the normal equations are accumulated in a single pass.
    """
    feature_cols = (value.alias(name) for name, value in features.items())
    df = materialize(
        df.select(
            *keep_cols,
            F.when(F.col("data_split") == "train", label).alias("label"),
            *feature_cols,
        )
    )
    n_train, min_label, max_label = df.agg(
        F.count("label"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.select(
            *keep_cols, F.lit(min_label).cast("double").alias("prediction")
        )
    encoded = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=512
    ).transform(df)
    regression = LinearRegression(regParam=RIDGE_PENALTY / n_train, solver="normal")
    return (
        regression.fit(encoded.filter(F.isnotnull("label")))
        .transform(encoded)
        .select(*keep_cols, "prediction")
    )


def predict_scene_sizes(granules: DataFrame) -> DataFrame:
    """Predict each granule's file size. Granules whose names end in 0, 1 or 2 are held out as the test set.

    Product type, beam mode, polarization and ground area affect size multiplicatively, so the model is linear in log
    size and log area.
    """
    wkt = F.when(geometry.is_polygon_wkt("footprint"), F.col("footprint"))
    df = granules.withColumns(
        {"wkt": wkt, "actual_bytes": positive_or_null("size_bytes")}
    )
    df = with_columns_evaluated_once(
        df.withColumn("shape", geometry.parse_wkt("wkt")),
        log_area=F.ln(geometry.area("shape")),
    )
    df = df.withColumn(
        "data_split",
        _assign_split("actual_bytes", F.col("granule_name").rlike(r"[012]\z")),
    )

    has_area = is_finite("log_area")
    categorical = {
        name: F.coalesce(name, F.lit(""))
        for name in ("processing_level", "beam_mode", "polarization")
    }
    features = {
        **categorical,
        "log_area": F.when(has_area, F.col("log_area")).otherwise(0.0),
        "unmapped_beam": F.when(~has_area, categorical["beam_mode"]),
    }
    keep_cols = ["granule_name", "data_split", "actual_bytes"]
    predictions = _fit_and_predict(df, F.ln("actual_bytes"), features, keep_cols)
    return predictions.select(
        *keep_cols,
        F.coalesce(F.exp("prediction"), F.lit(SCENE_GB * 1e9)).alias("predicted_bytes"),
    )


def predict_pair_coherence(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Predict each valid request's mean coherence. Pairs with a ``pair_id`` divisible by 5 are held out as the test set.

    Coherence decays with the temporal baseline, varies seasonally, and increases with filter strength.
    """
    products = describe_products(
        lines.filter(matches_product_type(COHERENCE_SCALE.ramp))
    )
    labels = products.groupBy("pair_id").agg(
        F.min_by("mean_value", "file_name").alias("actual_coherence")
    )
    df = requests.join(labels, "pair_id", "left")
    df = df.withColumn(
        "data_split", _assign_split("actual_coherence", F.col("pair_id") % 5 == 0)
    )

    baseline_days = F.abs(F.date_diff("secondary_date", "reference_date"))
    season_angle = (
        (F.unix_date("reference_date") + F.unix_date("secondary_date"))
        * F.pi()
        / DAYS_PER_YEAR
    )
    features = {
        **{f"decay_{tau}": F.exp(-baseline_days / tau) for tau in DECORRELATION_DAYS},
        "season_sine": F.sin(season_angle),
        "season_cosine": F.cos(season_angle),
        "filter": F.when(is_finite("filtstrength"), F.col("filtstrength")).otherwise(
            0.0
        ),
    }
    keep_cols = ["pair_id", "data_split", "actual_coherence"]
    # A mislabelled image can have an arbitrary mean, so clamp the label to keep such outliers from distorting the fit.
    predictions = _fit_and_predict(
        df, clamp(F.col("actual_coherence"), 0, 1), features, keep_cols
    )
    return predictions.select(
        *keep_cols,
        clamp(F.coalesce("prediction", F.lit(0.5)), 0, 1).alias("predicted_coherence"),
    )
