"""Repair the order of roles in conversations at the least cost.

A sound conversation is empty, or has at most one system turn and then pairs of a user's
and an assistant's turn. Each turn is kept (free), given another role (2) or deleted (3),
and empty turns may be inserted anywhere (2). Blank turns and repeated ones must go; a turn
that breaks off costs 1 more if it stays.

The edits are found by weighted CYK parsing. The nonterminals of the grammar, in Chomsky
normal form, are pairs of roles: a span of turns derives ``(p, q)`` if its repaired turns
lead from a turn of role p to one of role q. A cell holds the least (cost, audit) of a span
and nonterminal; the audit spells the edits, so ties go to the first in ASCII order. Cells
of single turns are closed under insertion before and behind them. Longer spans are
combined bottom-up by length. A pair joins at any middle role, so every way to split a
span gives the same cell, and one split a span is enough. Equal costs imply that neither
audit begins with the other, so the best parts make the best whole.

Conversations are cut into pieces of ``PIECE_TURNS`` turn numbers. Pieces are parsed and
repaired wherever they lie, and only their cells meet, so a very long conversation is spread
over many tasks.

Rows are ordered by turn, a null turn first, and by a hash of role and text where turns are
equal. A null role or text counts as one blank. A null ``conv_id`` is a conversation of its
own. Conversations without rows do not appear. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged

PIECE_TURNS = 256
SPACES = " \t\n\x0b\f\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
START = "-"
"""Stands for the role before the first turn."""
_NEXT = {START: "su", "s": "u", "u": "a", "a": "u"}
_LEGAL = {"su", "ua", "au"}
DELETE, REROLE, INSERT, BROKEN_OFF = 3, 2, 2, 1

Cells = dict[tuple[str, str], tuple[int, str, str]]
"""By nonterminal: cost, audit, and the role before each piece of the span."""


def _inserted() -> Cells:
    """The cheapest way from each role to each other one by inserted turns alone."""
    cells: Cells = {(p, p): (0, "", "") for p in _NEXT}
    for _ in _NEXT:
        for (p, r), (cost, audit, _) in list(cells.items()):
            for q in _NEXT[r].replace("s", ""):
                cells.setdefault((p, q), (cost + INSERT, audit + "I", ""))
    return cells


def combine(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans taken together."""
    out: Cells = {}
    for (p, r), x in left.items():
        for q in _NEXT:
            y = right.get((r, q))
            if y is None:
                continue
            best = out.get((p, q))
            if best is None or x[0] + y[0] <= best[0]:
                joined = (x[0] + y[0], x[1] + y[1], x[2] + y[2])
                if best is None or joined < best:
                    out[p, q] = joined
    return out


@cache
def _turn_cells(symbol: str) -> Cells:
    """A turn's role initial, upper-case if the turn breaks off; ``x`` must be deleted, ``o`` has another role."""
    cells: Cells = {(p, p): (DELETE, "D", "") for p in _NEXT}
    if symbol != "x":
        extra = BROKEN_OFF * symbol.isupper()
        for p, following in _NEXT.items():
            for q in following:
                kept = symbol.lower() == q
                if kept or q != "s":
                    cells[p, q] = (extra, "K", "") if kept else (REROLE + extra, "R", "")
    return combine(combine(_inserted(), cells), _inserted())


def join_spans(spans: list[Cells]) -> Cells:
    """Neighbours are combined until one span is left."""
    while len(spans) > 1:
        spans = [combine(*spans[k : k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0] if spans else _inserted()


def parse(symbols: str) -> Cells:
    return join_spans([_turn_cells(s) for s in symbols])


def best_repair(cells: Cells) -> tuple[int, str, str]:
    return min(cells[START, q] for q in (START, "a") if (START, q) in cells)


def _illegal(initials: str) -> int:
    return sum(initials[k : k + 2] not in _LEGAL for k in range(len(initials) - 1))


def _print(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def _turns(rows: DataFrame) -> DataFrame:
    """The rows with their piece; null turns are spread by hash, before all others."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    turns = turns.withColumn("print", _print(F.col("role"), F.col("text")))
    unplaced = F.conv(F.substring("print", 1, 4), 16, 10).cast("bigint") - (1 << 62)
    return turns.withColumn("piece", F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), unplaced))


def _piece_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = lru_cache(maxsize=1 << 12)(parse)
    for batch in batches:
        parsed = [known(s) if len(s) <= 32 else parse(s) for s in batch["symbols"].to_pylist()]
        cells = [[{"start": p, "stop": q, "cost": c[0], "audit": c[1]} for (p, q), c in own.items()] for own in parsed]
        kind = pa.list_(pa.struct([("start", pa.string()), ("stop", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
        initials = batch["initials"].to_pylist()
        yield pa.record_batch({
            "conv_id": batch["conv_id"], "piece": batch["piece"], "counts": batch["counts"], "cells": pa.array(cells, kind),
            "ends": pa.array([x[0] + x[-1] for x in initials]), "illegal": pa.array([_illegal(x) for x in initials], pa.int64()),
        })


def _piece_audits(cells: list[Cells], before: str) -> list[str]:
    """The part of the best audit that belongs to each piece, given the role before each."""
    inner = [c[p, q][1] for c, p, q in zip(cells, before, before[1:], strict=False)]
    return [*inner, min(cells[-1][before[-1], q] for q in (START, "a") if (before[-1], q) in cells[-1])[1]]


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("piece", pa.int64()), ("before", pa.string()), ("audit", pa.string())]))
    for batch in batches:
        illegal, costs, audits, steps = [], [], [], []
        for pieces in batch["pieces"].to_pylist():
            cells = [{(x["start"], x["stop"]): (x["cost"], x["audit"], x["start"]) for x in p["cells"]} for p in pieces]
            cost, audit, before = best_repair(join_spans(cells))
            ends = "".join(p["ends"] for p in pieces)
            illegal.append(sum(p["illegal"] for p in pieces) + sum(ends[k : k + 2] not in _LEGAL for k in range(1, len(ends) - 1, 2)))
            costs.append(cost)
            audits.append(audit)
            steps.append([{"piece": p["piece"], "before": b, "audit": a} for p, b, a in zip(pieces, before, _piece_audits(cells, before), strict=True)])
        yield pa.record_batch({
            **{name: batch[name] for name in ("conv_id", "gaps", "blank", "duplicate", "truncated")},
            "illegal": pa.array(illegal, pa.int64()), "cost": pa.array(costs, pa.int64()), "audit": pa.array(audits, pa.string()), "steps": pa.array(steps, kind),
        })


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of the best repair, and its ``steps`` by piece.

    ``gaps`` counts the turn numbers missing between the first and the last. ``blank``,
    ``duplicate`` (role and text stand earlier) and ``truncated`` (no closing ``.``, ``!`` or
    ``?``) count each turn's first fault, ``illegal`` the neighbours whose roles may not follow
    each other. The audit has a letter for each edit: Keep, Rerole, Delete, Insert. The
    result is stored, so it can be used several times.
    """
    conv = rows.schema["conv_id"].dataType.simpleString()
    written = F.rtrim("text", F.lit(SPACES))
    turns = _turns(rows).withColumns({"blank": written == "", "broken": ~F.substring(written, -1, 1).isin(".", "!", "?")})
    # Equal turns become one row with their number.
    records = turns.groupBy("conv_id", "piece", "turn", "role", "print").agg(
        F.count("*").alias("n"), F.max("blank").alias("blank"), F.max("broken").alias("broken"))
    repeated = records.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("print").alias("p")).agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("places")).where("places > 1")
    found = records.join(repeated, F.expr("conv_id <=> c and role = r and print = p"), "left")
    earlier = F.expr("first is not null and not first.turn <=> turn")
    initial = F.rpad("role", 1, "?")
    symbol = F.when(initial.isin(*ROLES), initial).otherwise("o")
    symbol = F.when(F.col("blank") | earlier, "x").when(F.col("broken"), F.upper(symbol)).otherwise(symbol)
    spelled = found.select(
        "conv_id", "piece", "turn", "print", F.expr("if(blank, n, 0)").alias("blank"),
        F.when(F.col("blank"), 0).when(earlier, F.col("n")).otherwise(F.col("n") - 1).alias("duplicate"),
        (~F.col("blank") & ~earlier & F.col("broken")).cast("bigint").alias("truncated"),
        F.rpad(symbol, F.col("n").cast("int"), F.lit("x")).alias("symbols"), F.repeat(initial, F.col("n").cast("int")).alias("initials"),
    )
    pieces = spelled.groupBy("conv_id", "piece").agg(
        F.array_sort(F.collect_list(F.struct("turn", "print", "symbols", "initials"))).alias("turns"),
        F.struct(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")], F.min("turn").alias("low"), F.max("turn").alias("high")).alias("counts"))
    pieces = pieces.select(
        "conv_id", "piece", F.array_join("turns.symbols", "").alias("symbols"), F.array_join("turns.initials", "").alias("initials"),
        F.col("counts").withField("turns", F.size(F.array_compact(F.array_distinct("turns.turn")))).alias("counts"))
    counts = pieces.schema["counts"].dataType.simpleString()
    cells = pieces.mapInArrow(_piece_cells, (
        f"conv_id {conv}, piece bigint, counts {counts}, cells array<struct<start: string, stop: string, cost: bigint, audit: string>>, ends string, illegal bigint"))
    totals = {c: F.sum(f"counts.{c}").alias(c) for c in ("blank", "duplicate", "truncated")}
    gaps = F.coalesce(F.max("counts.high") - F.min("counts.low") + 1 - F.sum("counts.turns"), F.lit(0)).alias("gaps")
    whole = cells.groupBy("conv_id").agg(gaps, *totals.values(), F.array_sort(F.collect_list(F.struct("piece", "ends", "illegal", "cells"))).alias("pieces"))
    return staged(whole.mapInArrow(_join_pieces, (
        f"conv_id {conv}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
        "steps array<struct<piece: bigint, before: string, audit: string>>")), "conversation-repairs")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each piece's audit along its rows; the audit comes first."""
    piece: tuple = ()
    audit, at, role, place, out = "", 0, START, 0, []

    def add(edit: str, turn: int | None, name: str, text: str) -> None:
        nonlocal role, place
        role = name[0]
        out.append((*piece, place, edit, turn, name, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            at += 1
            add("I", None, ROLES[_NEXT[role][-1]], "")

    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                insert()
                piece, audit, at, role, place = (row["conv_id"], row["piece"]), row["audit"], 0, row["before"], 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                add(edit, row["turn"], row["role"] if edit == "K" else ROLES[_NEXT[role][-1]], row["text"])
        if len(out) >= 1000:
            yield _edited(out, batch.schema)
            out.clear()
    insert()
    if piece:
        yield _edited(out, batch.schema)


def _edited(rows: list[tuple], source: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    kinds = {"conv_id": source.field("conv_id").type, "piece": pa.int64(), "place": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string(), "text": pa.string()}
    return pa.record_batch({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns, strict=True)})


def repair_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, piece, place, edit, turn, role, text``: the turns of the repaired conversations.

    ``repairs`` comes from :func:`plan_repairs` on the same rows. ``piece`` and ``place``
    give the order; an inserted turn has no turn number and an empty text.
    """
    conv = rows.schema["conv_id"].dataType.simpleString()
    steps = repairs.select("conv_id", F.explode("steps").alias("s")).select("conv_id", "s.piece", "s.before", "s.audit")
    both = _turns(rows).unionByName(steps, allowMissingColumns=True)
    dealt = both.repartition("conv_id", "piece").sortWithinPartitions("conv_id", "piece", F.col("audit").isNull(), "turn", "print")
    return dealt.mapInArrow(_edit, f"conv_id {conv}, piece bigint, place bigint, edit string, turn bigint, role string, text string")
