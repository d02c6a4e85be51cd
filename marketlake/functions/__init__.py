"""Column expressions shared by the operators; all are Spark built-ins."""

from marketlake.functions.columns import (
    guarded_rate,
    landing_day,
    pipeline_run_id,
    pseudonym,
    utc_date,
)
