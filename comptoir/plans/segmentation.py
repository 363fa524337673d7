"""k-means customer segmentation: the k sweep, the best k and the published segments.

The feature table is customer-sized; it is written once below the shared
checkpoint folder before the fits, so the many k-means passes read a short
lineage and an executor lost mid-sweep never re-runs the order facts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators import clustering, segments, stats
from comptoir.operators.clustering import Z_COLS, TooFewPointsError
from comptoir.operators.dimensions import DEFAULT_AS_OF
from comptoir.plans.star import build_star
from comptoir.session import materialize, scratch_path
from comptoir.sources.io import export_csv, literal_table, write_lines, write_table

SEGMENT_COLUMNS = ["customer_key", "name", "segment", "segment_name", "recency", "frequency", "monetary"]


def scaled_points(rfm: DataFrame) -> DataFrame:
    """RFM rows with z-scores, written once below the shared checkpoint folder."""
    base = materialize(rfm, "rfm")
    return materialize(stats.with_zscores(base), "rfm-scaled")


def require_points(points: DataFrame, k: int) -> None:
    """Fail clearly when there are fewer distinct scaled points than clusters."""
    distinct = points.select(*Z_COLS).distinct().limit(k).count()
    if distinct < k:
        raise TooFewPointsError(f"k-means needs at least {k} distinct points, found {distinct}")


def segment_customers(rfm: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10,
                      names: list[str] | None = None, points: DataFrame | None = None) -> DataFrame:
    """Every customer with cluster, segment (0 = highest mean spend) and segment_name."""
    points = points if points is not None else scaled_points(rfm)
    require_points(points, k)
    centres, _ = clustering.kmeans_fit(points, k, seed=seed, n_init=n_init)
    clustered = clustering.kmeans_assign(points, centres)
    return segments.apply_segments(clustered, names)


def rfm_segmentation(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                     k: int = 4, seed: int = 42, n_init: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segment customers with k-means and publish the table, the CSV export and the text report.

    Writes under ``output_dir`` (default: a new folder below the checkpoint
    root): ``rfm_segments`` (seven columns, replaced), ``segmentation_rfm_clients.csv``
    (features plus cluster, segment and name, by spend descending) and
    ``rapport_rfm.txt``. Returns the published table as read back.
    """
    rfm = build_star(spark, source_dir, as_of=as_of).rfm_features()
    return publish_segments(rfm, output_dir or scratch_path(spark, "segmentation"), k, seed, n_init, as_of)


def publish_segments(rfm: DataFrame, output_dir: str, k: int = 4, seed: int = 42, n_init: int = 10,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segment the customers of ``rfm`` and replace the published table, CSV export and report in ``output_dir``.

    Everything is computed and written elsewhere first, so a failure before
    that leaves the segments published earlier in place.
    """
    segmented = materialize(segment_customers(rfm, k=k, seed=seed, n_init=n_init), "segmented")
    write_table(segmented.select(*SEGMENT_COLUMNS), f"{output_dir}/rfm_segments", name="rfm_segments")
    export = segmented.select(*rfm.columns, "cluster", "segment", "segment_name") \
        .orderBy(F.col("monetary").desc(), F.col("customer_key"))
    export_csv(export, f"{output_dir}/segmentation_rfm_clients.csv")
    write_lines(segments.report_lines(segmented, as_of), f"{output_dir}/rapport_rfm.txt")
    return segmented.sparkSession.read.parquet(f"{output_dir}/rfm_segments")


def sweep(points: DataFrame, ks=range(2, 9), seed: int = 42, n_init: int = 10,
          parallel_k: int = 4) -> list[tuple[int, float, float]]:
    """(k, inertia, silhouette) for each feasible k: there must be k distinct points.

    The silhouette is the mean over all customers, by squared Euclidean
    distance, which takes time in proportion to the customers. The fits for all
    k share their passes; the scores are worked out side by side from driver threads.
    """
    distinct = points.select(*Z_COLS).distinct().limit(max(ks)).count()
    fits = clustering.kmeans_fits(points, [k for k in ks if k <= distinct], seed=seed, n_init=n_init)
    vectors = VectorAssembler(inputCols=Z_COLS, outputCol="features").transform(points)

    def scored(k):
        centres, cost = fits[k]
        return k, cost, float(ClusteringEvaluator(predictionCol="cluster").evaluate(clustering.kmeans_assign(vectors, centres)))

    with ThreadPoolExecutor(max_workers=max(1, parallel_k)) as pool:
        return sorted(pool.map(scored, fits))


def k_sweep(spark: SparkSession, source_dir: str, n_init: int = 10) -> DataFrame:
    """Inertia and silhouette of k-means for k = 2..8 on standardized RFM features."""
    points = scaled_points(build_star(spark, source_dir).rfm_features())
    rows = sweep(points, n_init=n_init)
    return literal_table(spark, rows, "k int, inertia double, silhouette double")


def best_k(spark: SparkSession, source_dir: str, n_init: int = 10) -> DataFrame:
    """The k with the highest silhouette (smallest k on a tie); segmentation still uses four."""
    sweep_df = k_sweep(spark, source_dir, n_init=n_init)
    return (sweep_df.orderBy(F.col("silhouette").desc(), F.col("k")).limit(1)
            .select("k", "silhouette", "inertia"))
