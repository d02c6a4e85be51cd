"""Data-quality checks: required fields, rule flags, run accounting and alerts.

Checks never drop data silently.  Quarantine moves a record to a side table
with its reason; flags report a record and leave it in place; alerts are
returned as rows for whatever delivers them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.contracts import LATEST_FIRST, QUARANTINE_REASON, QUARANTINE_RATIO_THRESHOLD


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def missing_columns(columns: Sequence[str]) -> Column:
    """The null columns among ``columns``, in the given order, joined with ','."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def split_required(df: DataFrame, columns: Sequence[str],
                   reason: str = QUARANTINE_REASON) -> tuple[DataFrame, DataFrame]:
    """Split into rows that fill every required column and rows that do not.

    Empty strings are values.  The bad side gets ``_quarantine_reason``.
    """
    bad = any_null(columns)
    return df.where(~bad), df.where(bad).withColumn("_quarantine_reason", F.lit(reason))


def check_range(column: str, lo: float, hi: float) -> Column:
    """True when ``column`` lies outside the inclusive range; a null passes."""
    return F.coalesce(~F.col(column).between(lo, hi), F.lit(False))


def check_allowed_values(column: str, values: Sequence[str]) -> Column:
    """True when ``column`` is not one of ``values`` (exact match); a null passes."""
    return F.coalesce(~F.col(column).isin(list(values)), F.lit(False))


def flag_rows(violating: DataFrame, rule: str, columns: Sequence[str]) -> DataFrame:
    """The report of rows that violate a flag rule, with the rule name."""
    return violating.select(*columns, F.lit(rule).alias("rule"))


def orphan_references(facts: DataFrame, column: str, dim: DataFrame, dim_key: str,
                      count_distinct: str | None = None) -> DataFrame:
    """Non-null ``column`` values of ``facts`` that match no ``dim_key``.

    Facts are pre-aggregated per value before the anti join, so the join
    shuffles one row per distinct value instead of every fact row.
    """
    aggs = [F.count(F.lit(1)).alias("records")]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias("leads"))
    per_value = facts.where(F.col(column).isNotNull()).groupBy(column).agg(*aggs)
    keys = dim.select(F.col(dim_key).alias(column)).distinct()
    return per_value.join(keys, column, "left_anti")


FRESHNESS_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampType()),
    T.StructField("max_event_ts", T.TimestampType()),
    T.StructField("lag_hours", T.DoubleType()),
    T.StructField("alert", T.BooleanType()),
])


def check_freshness(df: DataFrame, column: str, max_lag_hours: float,
                    as_of: datetime | Column) -> DataFrame:
    """One row: the newest ``column`` value, its lag behind ``as_of`` in hours, and an alert.

    An empty input has no newest value and is stale.
    """
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    lag = (F.unix_micros(as_of_col) - F.unix_micros(F.col("max_event_ts"))) / F.lit(3_600_000_000.0)
    return (
        df.agg(F.max(column).alias("max_event_ts"))
        .select(as_of_col.alias("as_of"), "max_event_ts")
        .withColumn("lag_hours", lag)
        .withColumn("alert", F.coalesce(F.col("lag_hours") > F.lit(float(max_lag_hours)), F.lit(True)))
    )


def run_metrics(tagged: DataFrame, stage: str, source: str, day_col: str = "_ingest_date",
                bad_col: str = "_bad", malformed_col: str | None = None) -> DataFrame:
    """Per landing day: records in, clean, quarantined (and malformed) in one pass.

    ``tagged`` holds one row per record with a boolean ``bad_col``; with
    ``malformed_col`` it also holds malformed lines, which count apart from
    ``rows_in``.  Rows with every flag null (such as a header-only file's
    placeholder) only make the day appear.
    """
    if malformed_col is None:
        loadable = F.lit(True)
        malformed = F.lit(0).cast("long")
    else:
        loadable = ~F.coalesce(F.col(malformed_col), F.lit(False))
        malformed = F.count_if(F.coalesce(F.col(malformed_col), F.lit(False)))
    counted = F.col(bad_col).isNotNull() & loadable
    return (
        tagged.groupBy(F.col(day_col).alias("ingest_date"))
        .agg(
            F.count_if(counted).alias("rows_in"),
            F.count_if(counted & ~F.col(bad_col)).alias("rows_clean"),
            F.count_if(counted & F.col(bad_col)).alias("rows_quarantined"),
            malformed.alias("malformed"),
        )
        .select(F.lit("bronze" if stage is None else stage).alias("stage"), F.lit(source).alias("source"),
                "ingest_date", "rows_in", "rows_clean", "rows_quarantined", "malformed")
    )


def quarantine_alerts(metrics: DataFrame, threshold: float = QUARANTINE_RATIO_THRESHOLD) -> DataFrame:
    """Loads whose quarantined share of input rows is strictly above ``threshold``.

    An empty load has ratio 0.  Malformed lines do not enter the ratio.
    """
    ratio = F.coalesce(F.try_divide(F.col("rows_quarantined").cast("double"), F.col("rows_in").cast("double")),
                       F.lit(0.0))
    return (
        metrics.withColumn("quarantine_ratio", ratio)
        .where(F.col("quarantine_ratio") > F.lit(threshold))
        .select("source", "ingest_date", "rows_in", "rows_quarantined", "quarantine_ratio")
    )


RULE_REPORT_SCHEMA = "rule string, action string, violations bigint"


@dataclass
class RuleOutcome:
    """What running a rule list does to a batch."""

    kept: DataFrame          # rows kept (deduplicated when a uniqueness rule asks), with ``_flags``
    quarantined: DataFrame   # rows set aside, with ``_quarantine_reason``
    report: DataFrame        # one row per rule: rule, action, violations


def apply_rules(df: DataFrame, rules: Sequence[dict], references: dict[str, DataFrame] | None = None,
                as_of: datetime | Column | None = None,
                order_by: Sequence[str | Column] = LATEST_FIRST) -> RuleOutcome:
    """Run a feed's rule catalog over a batch.

    Actions: ``quarantine`` (``not_null``) moves rows aside with their reason;
    ``dedupe_keep_latest`` (``uniqueness``) keeps the newest row per key;
    ``flag`` (``range_check``, ``allowed_values``, ``referential_integrity``)
    keeps rows and lists the rules they break in ``_flags``; ``alert``
    (``freshness``) reports 1 when the newest value lags ``as_of`` by more
    than ``max_lag_hours``.  Bounds are inclusive and a null passes every
    flag rule.  Flags are computed in one projection and the report in one
    aggregate; a referential rule joins the distinct reference keys, which
    are broadcast after a size check.
    """
    from marketlake.operators.dedupe import keep_latest
    from marketlake.operators.enrich import broadcast_if_small

    references = references or {}
    tagged = df
    flag_exprs: dict[str, Column] = {}
    for i, rule in enumerate(rules):
        kind = rule["rule"]
        if kind == "range_check":
            flag_exprs[kind] = check_range(rule["column"], rule["min"], rule["max"])
        elif kind == "allowed_values":
            flag_exprs[kind] = check_allowed_values(rule["column"], rule["values"])
        elif kind == "referential_integrity":
            keys = references[rule["reference"]].select(F.col(rule.get("key", rule["column"])).alias(f"_ref{i}"))
            keys = broadcast_if_small(keys.where(F.col(f"_ref{i}").isNotNull()).distinct())
            missing = F.col(rule["column"]).isNotNull() & F.col(f"_ref{i}").isNull()
            tagged = (tagged.join(keys, F.col(rule["column"]) == F.col(f"_ref{i}"), "left")
                      .withColumn(f"_miss{i}", missing).drop(f"_ref{i}"))
            flag_exprs[kind] = F.col(f"_miss{i}")
    required = [c for r in rules if r["rule"] == "not_null" for c in r["columns"]]
    bad = any_null(required)
    flags = F.array_compact(F.array(*[F.when(v, F.lit(k)) for k, v in flag_exprs.items()])) if flag_exprs else \
        F.array().cast("array<string>")
    tagged = tagged.withColumn("_bad", bad).withColumn("_flags", flags)
    base_cols = df.columns

    kept = tagged.where(~F.col("_bad"))
    quarantined = tagged.where(F.col("_bad")).select(*base_cols, F.lit(QUARANTINE_REASON).alias("_quarantine_reason"))
    aggs = {"not_null": F.count_if(F.col("_bad"))}
    for rule in rules:
        kind = rule["rule"]
        if kind == "uniqueness":
            aggs[kind] = F.count_if(~F.col("_bad")) - F.count_distinct(
                F.when(~F.col("_bad"), F.struct(*rule["columns"])))
            kept = keep_latest(kept, rule["columns"], order_by)
        elif kind in flag_exprs:
            aggs[kind] = F.count_if(~F.col("_bad") & F.array_contains("_flags", kind))
        elif kind == "freshness":
            newest = F.max(F.when(~F.col("_bad"), F.col(rule["column"])))
            clock = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
            lag = (F.unix_micros(clock) - F.unix_micros(newest)) / F.lit(3_600_000_000.0)
            aggs[kind] = F.coalesce(lag > F.lit(float(rule["max_lag_hours"])), F.lit(True)).cast("long")
    counted = tagged.agg(*[v.cast("long").alias(k) for k, v in aggs.items()])
    actions = {r["rule"]: r["action"] for r in rules}
    actions.setdefault("not_null", "quarantine")
    report = counted.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("rule"), F.lit(actions[k]).alias("action"), F.col(k).alias("violations"))
        for k in aggs if k in actions
    ])).alias("r")).select("r.*")
    return RuleOutcome(kept.select(*base_cols, "_flags"), quarantined, report)
