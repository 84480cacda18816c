"""Report sinks: partitioned report tables, key-merged tables and CSV export."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewatch.session import checkpoint_dir
from sitewatch.sources.ingest import write_partitions
from sitewatch.sources.schemas import AUDIT_COLUMNS

CRAWL_KEY = ["site", "report_date"]


def _part_files(spark, path: str) -> DataFrame | None:
    """(path, partition columns) of the data files under ``path``; None if it
    does not exist.  Only the listing is read."""
    try:
        return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).drop(
            "modificationTime", "length", "content")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_report(report: DataFrame, path: str, crawls: DataFrame | None = None) -> None:
    """Write a per-crawl report partitioned by (site, report_date).

    A rerun replaces only the crawls it holds; a crawl without rows writes
    nothing.  ``crawls`` names the crawls that were run: of those without any
    row now, the rows of earlier runs are replaced by an empty partition.
    """
    spark = report.sparkSession
    files = None if crawls is None else _part_files(spark, path)
    if files is None or not set(CRAWL_KEY) <= set(files.columns):
        write_partitions(report, path, CRAWL_KEY)
        return
    run = crawls.select(F.col("site").alias("s"), F.col("report_date").alias("d")).distinct()
    before = [tuple(r) for r in files.join(run, (F.col("site").cast("string") == F.col("s"))
                                           & (F.col("report_date").cast("date") == F.col("d")), "left_semi")
              .select("path").collect()]
    write_partitions(report, path, CRAWL_KEY)
    # Every partition that was written has new files only.
    left = _part_files(spark, path).join(spark.createDataFrame(before, "path string"), "path", "left_semi")
    empty = spark.createDataFrame([], report.drop(*CRAWL_KEY).schema)
    for row in left.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).distinct().collect():
        empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(row["folder"])


def read_report(spark, path: str, schema=None) -> DataFrame:
    """Read a per-crawl report; with a schema, a report without any crawl
    partition reads as an empty table."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    out = reader.parquet(path)
    return out.select(*schema.fieldNames()) if schema is not None else out


def read_if_present(spark, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written yet.

    Any other failure is raised, so a table that cannot be read just now is
    never taken for an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_by_key(spark, updates: DataFrame, path: str, keys: list[str],
                 partition_cols: list[str], scratch_name: str = "merge") -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``path`` by ``keys``.

    Only the partitions touched by the updates are rewritten: their current
    rows are read, rows whose key is updated are replaced, and the result is
    staged in the checkpoint folder before it overwrites those partitions.
    Replaying the same updates gives the same table.
    """
    scratch = os.path.join(checkpoint_dir(spark), f"{scratch_name}-{uuid.uuid4().hex}")
    updates.dropDuplicates(keys).write.parquet(os.path.join(scratch, "updates"))
    updates = spark.read.schema(updates.schema).parquet(os.path.join(scratch, "updates"))
    touched = updates.select(*partition_cols).distinct()
    current = read_if_present(spark, path)
    if current is not None:
        kept = (current.join(touched, partition_cols, "left_semi")
                .join(updates.select(*keys), keys, "left_anti"))
        merged = kept.unionByName(updates.select(*current.columns))
    else:
        merged = updates
    staged_path = os.path.join(scratch, "merged")
    merged.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    write_partitions(staged, path, partition_cols)
    return spark.read.parquet(path)


def export_audit_csv(audit: DataFrame, out_path: str) -> DataFrame:
    """Write one CSV file with a header per (site, report_date).

    Fields holding a comma, quote or newline are quoted with doubled quotes;
    null is an empty field; booleans are True/False.  Returns the exported
    rows read back from the files.
    """
    def text(c):
        col = F.col(c)
        dtype = dict(audit.dtypes)[c]
        if dtype == "boolean":
            return F.when(col, F.lit("True")).when(~col, F.lit("False"))
        return col.cast("string")

    rendered = audit.select(*CRAWL_KEY, "crawl_order", *[text(c).alias(c) for c in AUDIT_COLUMNS])
    # One file per crawl: all rows of a crawl go to one task, in visit order.
    (rendered.repartition(*CRAWL_KEY)
     .sortWithinPartitions(*CRAWL_KEY, "crawl_order")
     .drop("crawl_order")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("nullValue", "")
     .partitionBy(*CRAWL_KEY).csv(out_path))
    # The i-th data line of a crawl's file is its i-th exported row.
    positions = audit.select(
        *CRAWL_KEY, "crawl_order",
        F.row_number().over(Window.partitionBy(*CRAWL_KEY).orderBy("crawl_order")).alias("line"))
    back = read_exported_audit(audit.sparkSession, out_path)
    return (back.join(positions, CRAWL_KEY + ["line"], "inner")
            .select(*CRAWL_KEY, "crawl_order", *AUDIT_COLUMNS))


def export_site_csv(report: DataFrame, out_path: str, order: list[str]) -> DataFrame:
    """Write one CSV file with a header per site, rows sorted by ``order``.

    Fields holding a comma, quote or newline are quoted with doubled quotes;
    null and empty text are empty fields.  Returns the rows of this export,
    read back from its files, where an empty field is null.  Files of other
    sites stay as they are.
    """
    spark = report.sparkSession
    files = _part_files(spark, out_path)
    before = set() if files is None else {r["path"] for r in files.select("path").collect()}
    # A report has few rows per site, so each site is one task's file.
    (report.repartition("site").sortWithinPartitions("site", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("header", True).option("quote", '"').option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("site").csv(out_path))
    files = _part_files(spark, out_path)
    written = [] if files is None else sorted({r["path"] for r in files.select("path").collect()} - before)
    if not written:
        return spark.createDataFrame([], report.schema)
    return (spark.read.schema(report.schema).option("basePath", out_path)
            .option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(written).select(*report.columns))


def read_exported_audit(spark, path: str) -> DataFrame:
    """Read exported audit CSV files back into typed rows with their line
    number within the file (1 = first data line).

    Files are read whole (``multiLine``), so a file is never split and its
    lines keep their order.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("basePath", path)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(",".join(f"{c} string" for c in AUDIT_COLUMNS) + ",site string,report_date date")
           .csv(path)
           .withColumn("file", F.input_file_name())
           .withColumn("pos", F.monotonically_increasing_id()))
    w = Window.partitionBy("file").orderBy("pos")

    def flag(c):
        return F.when(F.col(c) == "True", True).when(F.col(c) == "False", False)

    ints = {"title_length", "meta_desc_length", "h1_count", "images_missing_alt"}
    bools = {"noindex", "has_og_tags", "has_schema"}
    cols = []
    for c in AUDIT_COLUMNS:
        if c in ints:
            cols.append(F.col(c).cast("int").alias(c))
        elif c in bools:
            cols.append(flag(c).alias(c))
        elif c == "load_time_s":
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*CRAWL_KEY, F.row_number().over(w).cast("int").alias("line"), *cols)
