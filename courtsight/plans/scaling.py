"""Jobs that fit scalers on the training seasons, save them and apply them to player features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courtsight.features.players import PLAYER_LAGS
from courtsight.ml.scaling import Scaling, fit_scaling, robust_scaling, row_norm_sql
from courtsight.ml.store import ModelStore
from courtsight.operators.panel import latest_period
from courtsight.operators.profiling import QUANTILE_TOLERANCE, quartiles
from courtsight.plans.inputs import read_player_features
from courtsight.runtime import materialize
from courtsight.sources.outputs import Outputs
from courtsight.sources.schemas import STINT_KEY

FEATURES = PLAYER_LAGS.columns


def scale_standard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize player features using the training mean and population standard deviation."""
    return _scale_features(spark, data_dir, output_dir, "standard")


def scale_minmax(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale player features so the training range maps to [0, 1]. Values are not clipped."""
    return _scale_features(spark, data_dir, output_dir, "minmax")


def scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Center and scale player features using the exact training median and interquartile range."""
    return _scale_features(spark, data_dir, output_dir, "robust")


def scale_maxabs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Divide player features by their maximum absolute training value, preserving zeros and signs."""
    return _scale_features(spark, data_dir, output_dir, "maxabs")


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each player feature vector to unit norm, keeping the original norm as `row_norm`."""
    df = read_player_features(spark, data_dir)
    df = df.selectExpr(*STINT_KEY, f"{row_norm_sql(FEATURES)} AS row_norm", *FEATURES)
    return Scaling.of("unit", FEATURES).apply(df)


def approx_scale_robust(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write player features scaled by approximate quartiles, and return per-feature statistics.

    `holdout_mean` shows how far the latest season has drifted from the training median.
    """
    outputs = Outputs(spark, output_dir)
    df = _read_features(spark, data_dir)
    training = df.filter("NOT is_holdout").selectExpr(*FEATURES)
    estimates = quartiles({"training": training}, QUANTILE_TOLERANCE)
    feature_quartiles = {
        row.column_name: (row.p25, row.p50, row.p75) for row in estimates.collect()
    }
    scaling = robust_scaling(FEATURES, [feature_quartiles[name] for name in FEATURES])
    ModelStore(outputs).save_scaling("players/approx_robust", scaling)
    scaled = outputs.write("scaled_player_features", scaling.apply(df))

    means = scaled.filter("is_holdout").selectExpr(
        *[f"avg({name}) AS {name}" for name in FEATURES]
    )
    drift = means.unpivot([], None, "column_name", "holdout_mean")
    return estimates.join(drift, "column_name").selectExpr(
        "column_name AS feature",
        "n AS n_train",
        "p25",
        "p50",
        "p75",
        "if(p75 = p25, 1D, p75 - p25) AS divisor",
        "holdout_mean",
    )


def _read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = read_player_features(spark, data_dir).selectExpr(*STINT_KEY, *FEATURES)
    df = materialize(features, "features")
    flagged = df.withColumn("is_holdout", col("season") == latest_period(df))
    return flagged.selectExpr(*STINT_KEY, "is_holdout", *FEATURES)


def _scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None, kind: str
) -> DataFrame:
    df = _read_features(spark, data_dir)
    scaling = fit_scaling(df.filter("NOT is_holdout"), FEATURES, kind)
    ModelStore(Outputs(spark, output_dir)).save_scaling(f"players/{kind}", scaling)
    return scaling.apply(df)
