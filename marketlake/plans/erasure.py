"""Erase visitors from every stored table that holds their ids, for good."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import EMAIL, WEB
from marketlake.operators.erasure import lines_naming, without_lines_naming, without_visitors
from marketlake.plans import jobs
from marketlake.sinks import tables

ERASURE_SCHEMA = "source string, layer string, erased long, kept long"


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(ids, "visitor_id", "left_semi")


def _lines_with_ids(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return lines.join(lines_naming(lines, ids), ["source_file", "line_no"], "left_semi")


def _erase(spark: SparkSession, wh: jobs.Warehouse, ids: DataFrame, path: str, table: str, schema,
           holding: Callable = _with_ids, others: Callable = without_visitors) -> tuple[int, int]:
    """Rewrite the landing days that hold the ids without them; rows erased and rows kept."""
    if not tables.exists(spark, path):
        return 0, 0
    rows = tables.read(spark, path, schema)
    total = rows.count()
    days = {r[0]: r[1] for r in holding(rows, ids).groupBy("_ingest_date").count().collect()}
    if days:
        tables.replace_partitions(others(rows, ids), path, "_ingest_date", days, log=wh.write_log, table=table)
    return sum(days.values()), total - sum(days.values())


def erase_visitors(spark: SparkSession, wh: jobs.Warehouse, ids: DataFrame) -> DataFrame:
    """Delete every web and email row of the visitors in ``ids`` (``visitor_id``) from all layers.

    A row is theirs if its ``visitor_id`` equals an id; a malformed line if its
    text contains one.  Rows without a visitor stay.  The ids are stored
    first, and every load leaves out the visitors stored there, so a reload of
    an old landing day does not bring them back, and a run that breaks off can
    simply be repeated.  Returns the deleted and remaining rows per feed and
    layer.  The marts hold no ids and stay as they are.
    """
    known = jobs.erased_visitors(spark, wh)
    asked = ids.select(F.col("visitor_id").cast("string")).where("visitor_id <> ''").distinct()
    new = asked if known is None else asked.join(known, "visitor_id", "left_anti")
    new.write.mode("append").parquet(wh.erased_visitors)
    # All ids ever given are looked for, so what an earlier run left undone is done now.
    erased = jobs.erased_visitors(spark, wh)

    def run(step: tuple) -> tuple[str, str, int, int]:
        contract, layer, *how = step
        return contract.name, layer, *_erase(spark, wh, erased, getattr(wh, layer)(contract.name), f"{layer}.{contract.name}", *how)

    steps: list[tuple] = []
    for contract in (WEB, EMAIL):
        jobs.settle_silver(spark, wh, contract.name)
        bronze = jobs.bronze_schema(contract)
        steps += [(contract, "bronze", bronze), (contract, "quarantine", jobs.quarantine_schema(contract)), (contract, "silver", jobs.silver_schema(contract))]
    steps.append((EMAIL, "malformed", jobs.MALFORMED_SCHEMA, _lines_with_ids, without_lines_naming))
    counts = jobs.in_parallel(run, steps)
    jobs.audit(spark, wh, "governance", "erase visitors", "succeeded", sum(n for _, _, n, _ in counts))
    return spark.createDataFrame(counts, ERASURE_SCHEMA)
