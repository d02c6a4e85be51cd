from __future__ import annotations

import itertools
import random
import re

import pytest

from marketlake.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def brute_repair(turns: list[tuple[str, bool, bool]]) -> tuple[int, str, list[str]]:
    """Try every list of edits with up to two insertions in each gap. Turns: role, must go, breaks off."""
    best = None
    gaps = itertools.product(*[["", "I", "II"]] * (len(turns) + 1))
    for inserted in gaps:
        for edits in itertools.product(*["D" if gone else "DKR" for _, gone, _ in turns]):
            audit = "".join(i + e for i, e in zip(inserted, [*edits, ""], strict=True))
            cost = 2 * audit.count("I") + 2 * audit.count("R") + 3 * audit.count("D") + sum(late and e != "D" for (_, _, late), e in zip(turns, edits, strict=True))
            if best and (cost, audit) >= best[:2]:
                continue
            rest, slots = iter(zip(turns, edits, strict=True)), []
            for letter in audit:
                if letter == "I":
                    slots.append("[ua]")
                else:
                    (role, _, _), edit = next(rest)
                    slots += [] if edit == "D" else [role[0]] if edit == "K" else ["[ua]"]
            for roles in itertools.product(*[s.strip("[]") for s in slots]):
                if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                    best = cost, audit, list(roles)
                    break
    return best


def test_cells_hold_the_cheapest_edits():
    rng = random.Random(5)
    cases = [[(rng.choice(["system", "user", "assistant", "tool"]), rng.random() < 0.2, rng.random() < 0.2) for _ in range(n % 5)] for n in range(60)]
    for turns in cases:
        symbols = "".join("x" if gone else (c.upper() if late else c) for role, gone, late in turns for c in [role[0] if role != "tool" else "o"])
        assert turn_repair.best_repair(turn_repair.parse(symbols))[:2] == brute_repair(turns)[:2], turns


def _faults(turns):
    """Faults and states of a conversation's turns, looked up one by one."""
    seen, counts, states = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in turns:
        body = (text or " ").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        states.append((role or " ", fault in ("blank", "duplicate"), fault == "truncated"))
    return counts, states


def _rows():
    # Conversations made up for the test.
    rng = random.Random(8)
    texts = ["Hello there.", "Who is it?", "No idea", " \t", "", "Well! ", "日本語。", None, "x" * 5000 + "."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return {c: [(2 * k + rng.randrange(2), rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(1, 4))] for c in range(80)}


def test_repairs_equal_trying_every_edit(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", 3)
    talks = _rows()
    rows = spark.createDataFrame([(c, *t, "x") for c, turns in talks.items() for t in turns], SCHEMA)
    repairs = turn_repair.plan_repairs(rows)
    found = {r["conv_id"]: r for r in repairs.collect()}
    told: dict = {c: [] for c in talks}
    for r in turn_repair.repair_turns(rows, repairs).orderBy("conv_id", "piece", "place").collect():
        told[r["conv_id"]].append((r["edit"], r["turn"], r["role"], r["text"]))
    assert found.keys() == talks.keys()
    for c, turns in talks.items():
        counts, states = _faults(turns)
        cost, audit, roles = brute_repair(states)
        numbers = [t[0] for t in turns]
        initials = [(r or " ")[0] for _, r, _ in turns]
        assert {k: found[c][k] for k in counts} == counts
        assert (found[c]["cost"], found[c]["audit"]) == (cost, audit)
        assert found[c]["gaps"] == numbers[-1] - numbers[0] + 1 - len(numbers)
        assert found[c]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        assert [r[0] for _, _, r, _ in told[c]] == roles and "".join(e for e, *_ in told[c]) == audit.replace("D", "")
        kept = iter([t for t, e in zip(turns, audit.replace("I", ""), strict=True) if e != "D"])
        for edit, turn, role, text in told[c]:
            source = (None, None, "") if edit == "I" else next(kept)
            assert (turn, text) == (source[0], source[2]) and (edit != "K" or role == source[1])


@pytest.mark.parametrize("piece", [2, 256])
def test_a_long_conversation_with_null_turns_and_repeated_rows(spark, monkeypatch, piece):
    monkeypatch.setattr(turn_repair, "PIECE_TURNS", piece)
    turns = [(k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(300) if k != 100]
    rows = [(1, *t, "x") for t in turns + turns[:1] * 3] + [(2, None, "user", "One?", "x"), (2, None, "assistant", "Two.", "x"), (None, 1, "system", "Three.", "x")]
    found = {r["conv_id"]: r for r in turn_repair.plan_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    # One turn is missing, so one is put in its place; the first stands four times.
    assert (found[1]["gaps"], found[1]["duplicate"], found[1]["illegal"], found[1]["cost"]) == (1, 3, 4, 11)
    assert found[1]["audit"] == "KDDD" + "K" * 99 + "I" + "K" * 199
    assert found[2]["gaps"] == 0 and found[2]["cost"] in (0, 4) and found[None]["cost"] == 3


def test_no_conversations(spark):
    rows = spark.createDataFrame([], SCHEMA)
    repairs = turn_repair.plan_repairs(rows)
    assert repairs.count() == 0 and turn_repair.repair_turns(rows, repairs).count() == 0
