"""CSV exports import like the tables they came from, stored profiles give the features of a fresh
build, and finished forecasts are scored against later readings."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from cellcast.sources import exports, tables

NAMES = ("demand_history", "labelled_rows", "scoring_rows")


def _export(spark, tables_dir, folder) -> list[str]:
    """Each table in two files whose columns stand in opposite order."""
    for name in NAMES:
        table = tables.read_table(spark, tables_dir, name)
        half = F.pmod(F.xxhash64(table.columns[0]), F.lit(2)) == 0
        for rows, columns in ((table.where(half), table.columns), (table.where(~half), table.columns[::-1])):
            writer = rows.select(*columns).coalesce(1).write.mode("append").options(**exports.CSV_OPTIONS)
            writer.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{folder}/{name}")
    return [f"{folder}/{name}" for name in NAMES]


def test_csv_text_stays_as_written_and_bad_records_have_a_reason(spark, tmp_path):
    # Made-up records: deliberately broken numbers, a short record and a missing id.
    (tmp_path / "feed.csv").write_text(
        "timestamp,geohash6,obs_id,day,demand,received_at\n"
        '02:15,12e456,1,3,0.1,2026-03-04T00:00:00Z\n'
        '2:15," ab""c\n,d",2,3,0.30000000000000004,2026-03-04T00:00:00Z\n'
        '2:15,"",3,x,0.5,2026-03-04T00:00:00Z\n'
        "2:15,qp02z1,4,3\n"
        "2:15,qp02z1,,3,0.5,\n"
        '"",,6,3,,\n'
    )
    rows = {r.obs_id: r for r in exports.read_export(spark, str(tmp_path / "feed.csv"), "demand_history").collect()}
    assert (rows[1].timestamp, rows[1].geohash6, rows[1].reason) == ("02:15", "12e456", None)
    assert (rows[2].geohash6, rows[2].demand, rows[2].reason) == (' ab"c\n,d', 0.30000000000000004, None)
    assert (rows[3].geohash6, rows[3].reason) == ("", "day not readable")
    assert rows[4].reason == "record not readable"
    assert rows[None].reason == "obs_id missing"
    assert (rows[6].timestamp, rows[6].geohash6, rows[6].demand, rows[6].reason) == ("", None, None, None)


def test_many_export_files_need_no_more_jobs(spark, tmp_path):
    """Files of two header orders, one of them empty; a group of jobs counts them."""
    for k in range(12):
        header, row = ("Index,demand", f"{k},0.5") if k % 2 else ("demand,Index", f"0.5,{k}")
        (tmp_path / f"part {k}%.csv").write_text(f"{header}\n{row}\n" if k else "")
    context, counts = spark.sparkContext, []
    for pattern in ("part [1-2]%.csv", "*.csv"):
        context.setJobGroup(f"headers {pattern}", "")
        rows = exports.read_export(spark, f"{tmp_path}/{pattern}", "labelled_rows")
        counts.append(len(context.statusTracker().getJobIdsForGroup(f"headers {pattern}")))
    context.setJobGroup("other", "")
    assert sorted((row["Index"], row["demand"]) for row in rows.collect()) == [(k, 0.5) for k in range(1, 12)]
    assert counts[0] == counts[1]
