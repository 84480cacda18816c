"""The click-bot log: parsing raw CSV lines, ingesting them, appending runs.

Log files mix the 5-field layout ``date,run_timestamp,site,engine,clicks``
with the legacy 4-field layout ``date,site,engine,clicks``.  Lines are parsed
one by one with Spark's CSV parser, so a bad value affects only its own line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitewatch.functions.text import file_name, first_iso_date, slug, strip_ws

LOG_HEADER = "date,run_timestamp,site,engine,clicks"

_FIELDS = "f1 STRING, f2 STRING, f3 STRING, f4 STRING, f5 STRING"
# Quoted sections may hold commas; they are removed before counting fields.
_QUOTED = r'"(?:[^"]|"")*"'


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Every line with its field count and first five fields (no filtering)."""
    fields = F.from_csv(F.col("line"), _FIELDS, {"mode": "PERMISSIVE", "escape": '"'})
    n_fields = F.regexp_count(F.regexp_replace("line", _QUOTED, "x"), F.lit(",")) + 1
    parsed = lines.select("file_path", "line_no", "line", n_fields.alias("n_fields"), fields.alias("f"))

    def field(i):
        # The CSV parser reads an empty field as null; a present field keeps
        # its text, so an empty one is ''.
        return F.when(F.col("n_fields") >= i, F.coalesce(F.col(f"f.f{i}"), F.lit("")))

    return parsed.select("file_path", "line_no", "line", "n_fields",
                         *[field(i).alias(f"f{i}") for i in range(1, 6)])


def _clicks_value(text):
    number = strip_ws(text).try_cast("decimal(38,10)")
    return F.coalesce(number.try_cast("long"), F.lit(0)).cast("long")


def read_click_log(lines: DataFrame) -> DataFrame:
    """Typed click rows of the kept lines.

    Empty lines, header lines (first field 'date' after trimming and
    lower-casing) and lines of fewer than four fields are skipped.
    """
    p = parse_click_lines(lines)
    keep = ((F.col("line") != "")
            & (F.col("n_fields") >= 4)
            & (F.lower(strip_ws(F.col("f1"))) != "date"))
    legacy = F.col("n_fields") == 4
    date_text = F.col("f1")
    return p.where(keep).select(
        "file_path", "line_no",
        first_iso_date(file_name(F.col("file_path"))).alias("file_date"),
        F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
               F.try_to_date(date_text, "yyyy-MM-dd")).alias("date"),
        F.when(legacy, F.lit("")).otherwise(F.col("f2")).alias("run_timestamp"),
        F.when(legacy, F.col("f2")).otherwise(F.col("f3")).alias("site"),
        F.when(legacy, F.col("f3")).otherwise(F.col("f4")).alias("engine"),
        _clicks_value(F.when(legacy, F.col("f4")).otherwise(F.col("f5"))).alias("clicks"),
    )


def click_log_ingest(lines: DataFrame, out_path: str) -> DataFrame:
    """Write the typed click table partitioned by (site, file_date) and
    return per-file counts of lines, kept rows and skipped lines.

    Partition overwrite is dynamic, so a rerun replaces only the partitions
    present in its input.
    """
    rows = read_click_log(lines)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("site", "file_date").parquet(out_path))
    written = lines.sparkSession.read.parquet(out_path)
    kept = written.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_kept"))
    per_file = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return (per_file.join(kept.join(lines.select("file_path").distinct(), "file_path", "left_semi"),
                          "file_path", "left")
            .select("file_path", "lines",
                    F.coalesce("rows_kept", F.lit(0)).cast("long").alias("rows_kept"))
            .withColumn("lines_skipped", F.col("lines") - F.col("rows_kept")))


def _csv_field(col):
    text = F.coalesce(col.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def click_rows_as_lines(rows: DataFrame, runner: str) -> DataFrame:
    """Render click rows as log lines of new files, one file per site and day.

    A file is ``bots/<runner>/<slug>/traffic_generated_<date>.csv``; line 1
    is the header and the rows follow in (run_timestamp, engine) order.
    """
    day = F.date_format("date", "yyyy-MM-dd")
    path = F.concat(F.lit(f"bots/{runner}/"), slug(F.col("site")),
                    F.lit("/traffic_generated_"), day, F.lit(".csv"))
    text = F.concat_ws(",", *[_csv_field(F.col(c)) for c in
                              ("date", "run_timestamp", "site", "engine", "clicks")])
    body = rows.select(path.alias("file_path"), "run_timestamp", "engine", text.alias("line"))
    w = Window.partitionBy("file_path").orderBy("run_timestamp", "engine")
    numbered = body.select("file_path", (F.row_number().over(w) + 1).cast("int").alias("line_no"), "line")
    headers = body.select("file_path").distinct().select(
        "file_path", F.lit(1).alias("line_no"), F.lit(LOG_HEADER).alias("line"))
    return headers.unionByName(numbered)


def append_click_log(hits: DataFrame, log_table: str, runner: str) -> DataFrame:
    """Append per-engine hit counts of bot runs to the click log table.

    ``hits`` has (site, run_timestamp, engine, hits).  Each becomes one row
    dated by the day at the start of its run time, written to new files of
    the runner ``runner``; the log table is only ever appended to, and a file
    that already exists stops the job before it writes.  Returns the
    appended rows as the log reader reads them back.
    """
    spark = hits.sparkSession
    rows = hits.select(
        F.to_date(F.substring("run_timestamp", 1, 10)).alias("date"),
        "run_timestamp", "site", "engine", F.col("hits").cast("long").alias("clicks"))
    new_lines = click_rows_as_lines(rows, runner)
    existing = spark.read.schema(CLICK_LOG_SCHEMA).parquet(log_table)
    clash = new_lines.select("file_path").distinct().join(
        existing.select("file_path").distinct(), "file_path", "left_semi")
    if not clash.isEmpty():
        raise FileExistsError(f"runner {runner!r} already wrote log files")
    new_lines.write.mode("append").parquet(log_table)
    appended = spark.read.schema(CLICK_LOG_SCHEMA).parquet(log_table).where(
        F.col("file_path").startswith(f"bots/{runner}/"))
    return read_click_log(appended).select("date", "run_timestamp", "site", "engine", "clicks")


CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])
