"""Conversation repair against a shortest-path search over (turn, state)."""

import hashlib
import heapq
import random

import pytest

from tillroll.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, section string"
FOLLOWS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and edits for turns given as first letter of the role and fault."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in "ua":
            if (last, role) in FOLLOWS:
                heapq.heappush(queue, (cost + 3, edits + "I", i, role))
        if i < len(turns):
            own, fault = turns[i]
            heapq.heappush(queue, (cost + 4, edits + "D", i + 1, last))
            if fault in ("", "truncated"):
                extra = 3 if fault else 0
                for edit, role, price in (("K", own, 0), ("R", "u", 3), ("R", "a", 3)):
                    if (last, role) in FOLLOWS:
                        heapq.heappush(queue, (cost + price + extra, edits + edit, i + 1, role))
    raise AssertionError("no repair")


def conversations(seed: int) -> list[tuple]:
    """Made-up conversations with missing, repeated, blank and unfinished turns, unknown roles and nulls."""
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(40)]:
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([f"Text {turn}.", "Really?", "cut off", " \t", None, f"é {turn}!\n"])
            rows += [(conv, rng.choice([turn, turn, turn, turn + 2, None]), role, text, "clash", "clash")] * rng.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("section", [1000, 3])
def test_repairs_are_the_cheapest(spark, monkeypatch, section):
    monkeypatch.setattr(turn_repair, "SECTION_TURNS", section)
    rows = conversations(section)
    table = spark.createDataFrame([*rows, (99, 0, "user", "Gone.", "", "")], SCHEMA)
    given: dict = {None: [], **{i: [] for i in range(40)}}
    for conv, turn, role, text, *_ in rows:
        given[conv].append((turn, role or " ", text or " "))
    got = {r.conv_id: r for r in turn_repair.repair_report(table.where("conv_id is null or conv_id < 99"), table).collect()}
    assert len(got) == len(given) + 1
    assert tuple(got[99])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, turns in given.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        faults, seen = [], set()
        for _, role, text in turns:
            faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
        roles = [role[0] for _, role, _ in turns]
        numbers = {t for t, *_ in turns if t is not None}
        cost, edits = cheapest(list(zip(roles, faults)))
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(roles, roles[1:]))
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert tuple(got[conv])[1:-1] == (gaps, *counts, illegal, cost, edits)


def test_repaired_turns_alternate_and_match_their_fingerprint(spark):
    table = spark.createDataFrame(conversations(7), SCHEMA)
    texts: dict = {}
    for r in sorted(turn_repair.repaired_turns(table).collect(), key=lambda r: (r.section, r.place)):
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    for r in turn_repair.repair_report(table, table).collect():
        turns = texts.get(r.conv_id, [])
        roles = [role for role, _ in turns if role != "system"]
        assert roles == ["user", "assistant"] * (len(roles) // 2)
        assert "system" not in [role for role, _ in turns[1:]]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(none, none).count() == 0
    assert turn_repair.repaired_turns(none).count() == 0
