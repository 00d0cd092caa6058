"""The producer's CSV export files: validation and publishing as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.csv import csv_cells, is_blank, record_json, strip_bom, strip_line
from cardflow.functions.money import money_sum
from cardflow.operators.rates import latest_rate_value
from cardflow.operators.reports import fraud_by_card
from cardflow.operators.silver import to_silver, with_route
from cardflow.functions.transactions import decode_body
from cardflow.session import run_dir
from cardflow.sources.tables import read_csv_lines, read_rates


def csv_records(lines: DataFrame, spread: int | None = None) -> DataFrame:
    """Data records of export files with their file's header cells.

    A file's first line is its header.  Headers are found by a partial
    aggregation (one row per file) and joined back, so lines never shuffle
    to sort by file; blank lines are skipped.  ``spread`` deals the lines out to so
    many tasks before they are split into cells, for callers that do much work on
    each record: lines are short, so a task of usual size in bytes holds very many.
    """
    clean = lines.select("file_name", "line_no", strip_line(F.col("line")).alias("line"))
    headers = clean.groupBy("file_name").agg(
        F.min_by(F.struct("line_no", "line"), F.col("line_no")).alias("_h")
    ).select(
        "file_name",
        F.col("_h.line_no").alias("header_no"),
        csv_cells(strip_bom(F.col("_h.line"))).alias("header"),
    )
    records = clean.join(headers, "file_name").where(
        (F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line"))
    )
    if spread:
        records = records.repartition(spread, "file_name", "line_no")
    return records.select("file_name", "line_no", "header", csv_cells(F.col("line")).alias("cells"))


def named_cells(records: DataFrame) -> DataFrame:
    """Records of files with any headers as one table of string columns.

    A first pass merges the headers: every name in any of them becomes a column,
    in the order of the first file that has it.  A cell that a record or its file
    lacks is NULL, an empty one ''.  Cells beyond the header go to the array
    ``surplus``.  Names that differ only in letter case, or that repeat
    file_name, line_no or surplus, get underscores; a name that a header repeats
    takes its last cell.
    """
    places = records.select("file_name", "header").distinct().select("file_name", F.posexplode("header").alias("at", "name"))
    firsts = places.groupBy("name").agg(F.min(F.struct("file_name", "at")).alias("first")).orderBy("first")
    columns, taken = [], {"file_name", "line_no", "surplus"}
    for (name,) in firsts.select("name").collect():
        label = name or "_"
        while label.lower() in taken:
            label += "_"
        taken.add(label.lower())
        back = F.array_position(F.reverse("header"), F.lit(name)).cast("int")
        columns.append(F.when(back > 0, F.get("cells", F.size("header") - back)).alias(label))
    beyond = F.size("cells") - F.size("header")
    surplus = F.when(beyond > 0, F.slice("cells", F.size("header") + 1, F.greatest(beyond, F.lit(0))))
    return records.select("file_name", "line_no", *columns, surplus.alias("surplus"))


def csv_malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Records whose cell count differs from their file's header."""
    recs = csv_records(read_csv_lines(spark, root))
    out = recs.select("file_name", "line_no", F.size("cells").alias("n_cells"),
                      F.size("header").alias("n_expected"))
    return out.where(F.col("n_cells") != F.col("n_expected"))


def publish_records(records: DataFrame, folder: str) -> None:
    """Write one JSON message (all values strings) per record to ``folder``."""
    records.select("file_name", "line_no", record_json(F.col("header"), F.col("cells")).alias("body")) \
        .write.mode("append").parquet(folder)


def csv_file_publish(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish every export-file record as one JSON message to a message folder."""
    target = folder or f"{run_dir(spark, 'csv_messages')}/messages"
    publish_records(csv_records(read_csv_lines(spark, root)), target)
    return spark.read.parquet(target)


def csv_history_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Take whole export files through messages, bronze, silver and gold tables
    under ``target``, and account for every record of every file.

    All tables keep the file name, so a load can be traced and repeated.
    """
    base = target or run_dir(spark, "csv_history")
    lines = read_csv_lines(spark, root)
    publish_records(csv_records(lines), f"{base}/messages")
    messages = spark.read.parquet(f"{base}/messages")
    messages.select("file_name", decode_body(F.col("body")).alias("transaction_data")).write.parquet(f"{base}/bronze")
    bronze = spark.read.parquet(f"{base}/bronze")
    silver = with_route(to_silver(bronze, latest_rate_value(read_rates(spark, root)), keep=("file_name",)))
    silver = silver.where(F.col("route").isNotNull())
    silver.write.partitionBy("route").parquet(f"{base}/silver")
    stored = spark.read.schema(silver.schema).parquet(f"{base}/silver")
    fraud, safe = F.col("route") == "fraud", F.col("route") == "safe"
    fraud_by_card(stored.where(fraud)).write.parquet(f"{base}/gold")

    files = lines.select("file_name").distinct()
    records = bronze.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    routed = stored.groupBy("file_name").agg(F.count_if(fraud).alias("fraud_rows"), F.count_if(safe).alias("safe_rows"),
                                             money_sum(F.when(fraud, F.col("Amount_USD"))).alias("fraud_amount_usd"))
    counted = files.join(records, "file_name", "left").join(routed, "file_name", "left").fillna(0, ["records", "fraud_rows", "safe_rows"])
    return counted.select("file_name", "records", "fraud_rows", "safe_rows",
                          (F.col("records") - F.col("fraud_rows") - F.col("safe_rows")).alias("unrouted_rows"), "fraud_amount_usd")


def _csv_cells_sql(expr: str) -> str:
    return (
        f"""list_transform(regexp_extract_all(',' || {expr}, ',("(?:[^"]|"")*"|[^,]*)', 1),"""
        """ lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')"""
        """ THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END)"""
    )


CSV_MALFORMED_LINES_SQL = f"""
WITH clean AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS line FROM txn_csv_lines
), headers AS (
  SELECT file_name, arg_min(line_no, line_no) AS header_no,
         {_csv_cells_sql("regexp_replace(arg_min(line, line_no), '^\\x{FEFF}', '')")} AS header
  FROM clean GROUP BY file_name
)
SELECT c.file_name, c.line_no, CAST(len({_csv_cells_sql('c.line')}) AS INTEGER) AS n_cells,
       CAST(len(h.header) AS INTEGER) AS n_expected
FROM clean c JOIN headers h USING (file_name)
WHERE c.line_no > h.header_no AND trim(c.line) <> ''
  AND len({_csv_cells_sql('c.line')}) <> len(h.header)
"""
