"""Distribution of the RFM features: summaries, histograms, z-scores and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import stats
from comptoir.operators.dimensions import DEFAULT_AS_OF
from comptoir.plans.star import build_star
from comptoir.session import materialize


def _rfm(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return build_star(spark, source_dir, as_of=as_of).rfm_features()


def _rfm_written(spark, source_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The feature table written once, for jobs that read it in several passes."""
    return materialize(_rfm(spark, source_dir, as_of), "rfm")


def describe_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of R, F and M."""
    return stats.describe(_rfm_written(spark, source_dir), exact=True)


def describe_features_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """As describe_features with sketch quartiles (rank error at most n / accuracy)."""
    return stats.describe(_rfm(spark, source_dir), exact=False, accuracy=accuracy)


def feature_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in each column of the RFM feature table."""
    return stats.null_counts(_rfm(spark, source_dir))


def feature_histograms(spark: SparkSession, source_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of recency, frequency and monetary."""
    return stats.histograms(_rfm(spark, source_dir), bins=bins)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """z-scores of recency, frequency and monetary for every customer."""
    return stats.standardize(_rfm_written(spark, source_dir))


def rfm_outliers_zscore(spark: SparkSession, source_dir: str, threshold: float = 3.0) -> DataFrame:
    """Customers more than ``threshold`` standard deviations from the mean in any feature."""
    return stats.zscore_outliers(stats.standardize(_rfm_written(spark, source_dir)), threshold=threshold)


def rfm_outliers_iqr(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    """Buyers outside the interquartile fences of frequency or monetary value."""
    buyers = _rfm_written(spark, source_dir).filter(F.col("frequency") > 0)
    return stats.iqr_outliers(buyers, ["frequency", "monetary"], k=k)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classic 1-5 RFM scores by exact quintiles (recency reversed) and the three-digit RFM cell."""
    scored = stats.quantile_scores(_rfm_written(spark, source_dir), stats.FEATURES, reverse={"recency"})
    cell = F.concat(*[F.col(f"{f}_score").cast("string") for f in stats.FEATURES])
    return scored.withColumn("rfm_cell", cell)
