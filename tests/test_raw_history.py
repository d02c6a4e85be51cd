"""Loading from raw files: line numbers, malformed lines, groups of days and the account of every file."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marketlake.contracts import ADS, EMAIL, EMAIL_HEADER
from marketlake.plans import jobs, raw_history
from marketlake.session import new_workspace
from marketlake.sources import files


def _write(tmp_path, name: str, lines: list[str], end: str = "\n") -> None:
    path = tmp_path / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + end, encoding="utf-8", newline="")


def test_lines_keep_their_numbers_when_tasks_share_a_file(spark, tmp_path):
    long = [f"line {n} " + "é" * (n % 50) for n in range(1, 4001)]
    long[10:13] = ["", "ends in a return\r", ""]
    _write(tmp_path, f"{EMAIL.name}/dt=2026-03-02/long.csv", long)
    _write(tmp_path, f"{EMAIL.name}/dt=2026-03-02/hour=01/short.csv", ["a", "", "b"], end="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        lines = files.landing_lines(spark, str(tmp_path), EMAIL)
        assert lines.select(F.spark_partition_id()).distinct().count() > 10
        got = {(r["source_file"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {("long.csv", n): x for n, x in enumerate(long, 1)} | {("short.csv", n): x for n, x in enumerate(["a", "", "b"], 1)}


def test_days_are_grouped_by_size():
    day = lambda n: dt.date(2026, 3, n)
    sizes = {day(3): 5, day(1): 4, day(2): 4, day(4): 90, day(5): 1}
    assert raw_history.day_groups(sizes, 10) == [[day(1), day(2)], [day(3)], [day(4)], [day(5)]]
    assert raw_history.day_groups({}) == []


# Ad records and email lines made up for the test.
def _ad(**more) -> str:
    return json.dumps({"campaign_id": "CMP-1", "channel": "google_ads", "report_date": "2026-03-01", "spend_usd": 5.0, "unknown": 1} | more)


@pytest.mark.parametrize("group_bytes", [1, 1 << 40])
def test_every_file_is_accounted_for(spark, tmp_path, group_bytes):
    _write(tmp_path, f"{ADS.name}/dt=2026-03-02/a.json", [_ad(), _ad(channel=None), "{not json", "", _ad(channel="meta_ads")])
    _write(tmp_path, f"{ADS.name}/dt=2026-03-03/a.json", [_ad(spend_usd=7.5)])
    _write(tmp_path, f"{ADS.name}/dt=2026-03-04/empty.json", [])
    _write(tmp_path, f"{EMAIL.name}/dt=2026-03-02/a.csv", [EMAIL_HEADER, "e1,EML-1,VIS-1,send,2026-03-01 10:00:00,CMP-1", "e2,EML-1", ",EML-1,VIS-1,send,2026-03-01 10:00:00,"])
    _write(tmp_path, f"{EMAIL.name}/dt=2026-03-02/b.csv", [EMAIL_HEADER])
    dimension = spark.createDataFrame([("CMP-1", "Spring", "paid_search", 1.0, "2026-03-01", None)], jobs.CAMPAIGN_SCHEMA)
    wh = jobs.Warehouse(new_workspace(spark, "t-raw"))

    def run():
        found = raw_history.load_history(spark, str(tmp_path), wh, dimension, group_bytes).collect()
        silver = jobs.read_silver(spark, wh, ADS.name).collect()
        return {r["source_file"].replace(f"{ADS.name}/dt=2026-03-", "ads ").replace(f"{EMAIL.name}/dt=2026-03-", "email "): tuple(r)[3:] for r in found}, sorted(map(str, silver))

    accounts, silver = run()
    assert accounts == {
        "ads 02/a.json": (3, 2, 1, 1, 1), "ads 03/a.json": (1, 1, 0, 0, 1), "ads 04/empty.json": (0, 0, 0, 0, 0),
        "email 02/a.csv": (2, 1, 1, 1, 1), "email 02/b.csv": (0, 0, 0, 0, 0),
    }
    assert run() == (accounts, silver)
    assert spark.read.parquet(wh.mart("campaign_roi_daily")).agg(F.sum("spend_usd")).first()[0] == 12.5
    assert jobs.read_silver(spark, wh, ADS.name).where("spend_usd = 7.5").select("source_file", "line_no").first()[1] == 1


def test_a_load_into_a_table_of_other_types_writes_nothing(spark, tmp_path):
    _write(tmp_path, f"{ADS.name}/dt=2026-03-02/a.json", [_ad()])
    wh = jobs.Warehouse(new_workspace(spark, "t-raw-drift"))
    spark.sql("select 'x' as clicks, date'2026-03-01' as _ingest_date").write.partitionBy("_ingest_date").parquet(wh.bronze(ADS.name))
    with pytest.raises(ValueError, match="schema drift"):
        raw_history.load_history(spark, str(tmp_path), wh, spark.createDataFrame([], jobs.CAMPAIGN_SCHEMA))
    assert not jobs.tables.exists(spark, wh.quarantine(ADS.name)) and not jobs.tables.exists(spark, wh.silver(ADS.name))
