"""Find and leave out the rows that hold given visitor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lines_naming(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``source_file, line_no`` of the lines whose text contains one of the ids (``visitor_id``).

    Every substring as long as some id is looked up by a join, so neither
    the lines nor the ids are compared one by one.
    """
    sizes = [r[0] for r in ids.select(F.length("visitor_id")).distinct().collect() if r[0]]
    pieces = [F.expr(f"if(length(line) < {n}, array(), transform(sequence(1, length(line) - {n - 1}), i -> substring(line, i, {n})))") for n in sizes]
    if not pieces:
        return lines.select("source_file", "line_no").limit(0)
    parts = F.array_distinct(F.flatten(F.array(*pieces)))
    named = lines.select("source_file", "line_no", F.explode(parts).alias("visitor_id"))
    return named.join(ids, "visitor_id", "left_semi").select("source_file", "line_no").distinct()


def without_visitors(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of other visitors and of none."""
    return rows.join(ids, "visitor_id", "left_anti").select(rows.columns)


def without_lines_naming(lines: DataFrame, ids: DataFrame) -> DataFrame:
    return lines.join(lines_naming(lines, ids), ["source_file", "line_no"], "left_anti").select(lines.columns)
