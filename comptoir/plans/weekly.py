"""The weekly run: refresh the warehouse, republish the customer segments, audit what was published.

Each step works on the tables that the one before left and records its
result in the run's folder when it is done. A run that was stopped goes on
after its last finished step when it is started again with the same folder.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators import rfm
from comptoir.operators.dimensions import DEFAULT_AS_OF
from comptoir.operators.quality import (DIM_CUSTOMER_CONTRACT, DIM_PRODUCT_CONTRACT, FACT_ORDERS_CONTRACT,
                                        RFM_SEGMENTS_CONTRACT)
from comptoir.plans.quality import audit_published
from comptoir.plans.segmentation import publish_segments
from comptoir.plans.warehouse import TABLES, read_stored, refresh_tables
from comptoir.session import scratch_path
from comptoir.sources.io import Sources, literal_table, read_sources, table_exists, write_lines

log = logging.getLogger(__name__)

CONTRACTS = {"dim_customer": DIM_CUSTOMER_CONTRACT, "dim_product": DIM_PRODUCT_CONTRACT, "fact_orders": FACT_ORDERS_CONTRACT}
_COUNTS = "table_name string, rows bigint"


def _step(spark: SparkSession, run_dir: str, name: str, work: Callable[[], list[tuple[str, int]]]) -> dict[str, int]:
    """What ``work`` returns as (table, count) rows, or what it returned when this run did it before."""
    record = f"{run_dir}/progress/{name}"
    if not table_exists(spark, record):
        log.info("weekly run: %s", name)
        literal_table(spark, work(), _COUNTS).write.mode("overwrite").parquet(record)
    return {row["table_name"]: row["rows"] for row in spark.read.schema(_COUNTS).parquet(record).collect()}


def stored_rows(spark: SparkSession, warehouse_dir: str) -> list[tuple[str, int]]:
    """Number of rows in each warehouse table."""
    return [(name, read_stored(spark, warehouse_dir, name).count()) for name in TABLES]


def segment_stored_customers(spark: SparkSession, warehouse_dir: str, segments_dir: str, as_of=DEFAULT_AS_OF) -> list[tuple[str, int]]:
    """Replace the published segments by those of the stored customers and orders."""
    features = rfm.rfm_features(read_stored(spark, warehouse_dir, "fact_orders"), read_stored(spark, warehouse_dir, "dim_customer"), as_of)
    return [("rfm_segments", publish_segments(features, segments_dir, as_of=as_of).count())]


def audit_stored(spark: SparkSession, warehouse_dir: str, segments_dir: str, audit_dir: str) -> list[tuple[str, int]]:
    """Audit every row of the published tables; rows that break their contract, per table.

    Tables with such rows are named in the text file ``alert`` of
    ``audit_dir``, each with its first five failures; without any, the file
    is empty.
    """
    tables = {name: (read_stored(spark, warehouse_dir, name), contract) for name, contract in CONTRACTS.items()}
    tables["rfm_segments"] = spark.read.parquet(f"{segments_dir}/rfm_segments"), RFM_SEGMENTS_CONTRACT
    summaries = audit_published(spark, tables, audit_dir)
    first = spark.read.parquet(f"{audit_dir}/first_failures").orderBy("table_name", "row_key").collect()  # five a table at most
    lines = []
    for name, _, invalid, total in summaries:
        if invalid:
            log.warning("%s of %s rows of %s break their contract", invalid, total, name)
            lines.append(f"{name}: {invalid} of {total} rows break their contract")
            lines += [f"  key {row['row_key']}: {', '.join(row['failed'])}" for row in first if row["table_name"] == name]
    write_lines(literal_table(spark, list(enumerate(lines)), "line_no int, line string"), f"{audit_dir}/alert")
    return [(name, invalid) for name, _, invalid, _ in summaries]


def weekly_run(spark: SparkSession, sources: Sources | str, warehouse_dir: str, segments_dir: str,
               run_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh, segment and audit; returns inserted, total and invalid rows and whether to alert, per table.

    ``run_dir`` holds the progress of one week's run, its audit and its alert
    file; by default it is a new folder below the checkpoint root. A step that
    fails ends the run with its error, and the segments published before stay.
    """
    if isinstance(sources, str):
        sources = read_sources(spark, sources)
    run_dir = run_dir or scratch_path(spark, "weekly-run")
    # Rows are counted before the refresh, so that a refresh in two goes still counts all that it appended.
    before = _step(spark, run_dir, "count", lambda: stored_rows(spark, warehouse_dir))
    total = _step(spark, run_dir, "refresh", lambda: (
        refresh_tables(spark, sources, warehouse_dir, as_of), stored_rows(spark, warehouse_dir))[1])
    segments = _step(spark, run_dir, "segments", lambda: segment_stored_customers(spark, warehouse_dir, segments_dir, as_of))
    invalid = _step(spark, run_dir, "audit", lambda: audit_stored(spark, warehouse_dir, segments_dir, f"{run_dir}/audit"))
    total |= segments
    before["rfm_segments"] = 0  # replaced as a whole
    rows = [(name, total[name] - before[name], total[name], invalid.get(name), bool(invalid.get(name))) for name in total]
    return literal_table(spark, rows, "table_name string, inserted bigint, total bigint, invalid bigint, alert boolean")
