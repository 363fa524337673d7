"""Source readers and table writers.

Readers apply the declared schemas; writers append or replace Parquet
tables and report how many rows they wrote through a metrics observation,
so the count costs no second pass over the data.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from comptoir.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``name.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table (products, customers or order_lines) with its declared schema."""
    schema = schemas.SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Sources:
    """The three source tables of the shop."""

    products: DataFrame
    customers: DataFrame
    order_lines: DataFrame


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read products, customers and order_lines from ``folder``."""
    return Sources(
        products=read_source(spark, folder, "products"),
        customers=read_source(spark, folder, "customers"),
        order_lines=read_source(spark, folder, "order_lines"),
    )


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, name: str = "rows") -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count comes from an observation attached to the write itself, so
    the data is computed once.
    """
    obs = Observation(f"write_{name}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a table written by :func:`write_table`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been committed at ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with a header, keeping quotes and spaces intact.

    The row order of ``df`` is kept by writing a single ordered file per
    range partition; readers concatenate part files in name order.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no",
                text_col: str = "line") -> None:
    """Write a small ordered set of text lines as one UTF-8 text file."""
    (lines.coalesce(1).sortWithinPartitions(order_col).select(text_col)
     .write.mode("overwrite").option("encoding", "UTF-8").text(path))


def local_folder(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be listed with ``os``."""
    return path[5:] if path.startswith("file:") else path


def list_parts(path: str, suffix: str) -> list[str]:
    """Part files of a locally written table, in name order."""
    folder = local_folder(path)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(suffix))


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small table of literal rows (NULLs allowed) built inside the JVM.

    Used for code lists, report headings and a few driver-side numbers; the
    rows become one inline expression, so no Python worker is involved.
    """
    from pyspark.sql import types as T
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    fields = schema.fields
    if not rows:
        empty = F.array().cast(T.ArrayType(schema))
        return spark.range(1).select(F.inline(empty))
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              properties: dict | None = None, schema=None) -> DataFrame:
    """Read a database table in parallel slices of ``partition_column``.

    Without a partition column the whole table comes through one
    connection; with one, each of ``num_partitions`` tasks reads its own
    range, which is how a large source table should be read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def create_tables(spark: SparkSession, folder: str, table_schemas: dict, reset: bool = False) -> list[str]:
    """Create empty Parquet tables with their declared schemas; returns the names created.

    With ``reset`` every table is replaced by an empty one; otherwise only
    missing tables are created, so an existing store is left untouched.
    """
    created = []
    for name, schema in table_schemas.items():
        path = f"{folder.rstrip('/')}/{name}"
        if reset or not table_exists(spark, path):
            literal_table(spark, [], schema).write.mode("overwrite").parquet(path)
            created.append(name)
    return created
