"""Import of headered CSV exports of the reading feed, the labelled rows and the scoring rows.

No type is inferred. Every field is read as text and converted to its declared type, so clocks keep
their zeros, cells their case and outer spaces, and a field that can't be converted sends its record
to the quarantine with a reason instead of becoming null. Null is an empty field, empty text is
``""``, and quotes inside text are doubled.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellcast.session import run_folder
from cellcast.sources import ingest, schemas
from cellcast.sources.sinks import write_table

CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# An empty field reads as this mark and then as null; with Spark's own mark, "", empty text would too.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\x00"}
UNREADABLE = "unreadable record"
SHARED_COLUMNS = ("geohash", "day", "clock", "hour", "minute", "slot", "demand")
RECORD_IDS = {"demand_history": "obs_id", "labelled_rows": "Index", "scoring_rows": "Index"}


def _text_records(spark: SparkSession, path: str) -> DataFrame:
    """All records as text, columns by header name; files may order their columns differently."""
    # One job finds the first line of every file, however many there are.
    start = F.col("_metadata.file_block_start")
    lines = spark.read.text(path).where("value != ''").select("value", F.input_file_name().alias("file"), F.struct(start, F.monotonically_increasing_id()).alias("at"))
    first = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    files_by_header = {
        tuple(next(csv.reader([row["header"].removeprefix("\ufeff")]))): [unquote(file) for file in row["files"]]
        for row in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    }
    reader = spark.read.options(**READ_OPTIONS, multiLine=True, columnNameOfCorruptRecord=UNREADABLE)
    parts = [
        reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in (*header, UNREADABLE)])).csv(files)
        for header, files in files_by_header.items()
    ]
    if not parts:
        return spark.createDataFrame([], f"`{UNREADABLE}` string")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """An export of table ``name`` with its declared columns, and ``reason`` where a record can't be used."""
    text = _text_records(spark, path)
    columns, reasons = [], [F.when(F.col(UNREADABLE).isNotNull(), F.lit("record not readable"))]
    for field in schemas.SCHEMAS[name].fields:
        raw = F.col(field.name) if field.name in text.columns else F.lit(None).cast("string")
        value = raw if field.dataType == T.StringType() else raw.try_cast(field.dataType)
        columns.append(value.alias(field.name))
        reasons.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"{field.name} not readable")))
        if field.name == RECORD_IDS[name]:
            reasons.append(F.when(raw.isNull(), F.lit(f"{field.name} missing")))
    return text.select(*columns, F.coalesce(*reasons).alias("reason"))


def import_exports(spark: SparkSession, history_csv: str, labelled_csv: str, scoring_csv: str) -> DataFrame:
    """Write a clean table and a quarantine per export and return all valid records in one form.

    The same checks apply as when the tables are ingested from Parquet. Columns: ``source``
    (``history``, ``train`` or ``score``), ``id``, cell, day, clock parts and demand.
    """
    folder = run_folder(spark, "csv_import")
    raw = read_export(spark, history_csv, "demand_history")
    clean, quarantine = ingest.split_readings(raw.where("reason IS NULL").drop("reason"))
    write_table(quarantine.unionByName(raw.where("reason IS NOT NULL")), f"{folder}/history_quarantine")
    history = write_table(clean, f"{folder}/history", partition_by=["day"])
    records = [history.select(F.lit("history").alias("source"), F.col("obs_id").alias("id"), *SHARED_COLUMNS)]

    exports = {
        "train": read_export(spark, labelled_csv, "labelled_rows"),
        "score": read_export(spark, scoring_csv, "scoring_rows"),
    }
    for part, raw in exports.items():
        write_table(raw.where("reason IS NOT NULL"), f"{folder}/{part}_unreadable")
        clean, quarantine = ingest.split_rows(ingest.conform_part(raw.where("reason IS NULL"), part))
        write_table(quarantine, f"{folder}/{part}_quarantine")
        rows = write_table(clean, f"{folder}/{part}")
        records.append(rows.select(F.col("part").alias("source"), F.col("row_id").alias("id"), *SHARED_COLUMNS))
    return reduce(DataFrame.unionByName, records)

