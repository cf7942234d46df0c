"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A sound conversation is empty, or one or more exchanges of a user's and an assistant's turn,
perhaps after one system turn.  The cheapest edits that make it so are found by interval
parsing (CYK) with a weighted grammar in Chomsky normal form.  Its symbols say what a span of
turns does: "lead from state p to state q", where a state is the role that came last.
A span of such a kind is two shorter ones, p to r and r to q; a single turn is kept, given
another role or deleted; and turns may be inserted anywhere, which closes every cell.
Each cell holds its least cost and, among equals, the least list of edits.

Spans are combined bottom-up by length.  As symbols only speak of the ends of a span, each way
to split it gives the same cell, so one split is enough and a conversation takes linear time.

Spark sorts the turns by conversation, so that even one very long conversation spreads over
many tasks.  Tasks parse sections of bounded size; the sections' cells are combined for each
conversation and decide how every section is edited.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3  # for a kept turn that doesn't end with . ! or ?

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FINAL = (START, ASSISTANT)
PAIRS = {a + b for a, b in ("su", "ua", "au")}

SECTION_TURNS = 1000
SECTION_CHARS = 4_000_000

Entry = tuple[int, str] | None  # cost and edits
Cell = tuple[tuple[Entry, ...], ...]  # by first and last state


def least(entries: Iterable[Entry]) -> Entry:
    return min((e for e in entries if e), default=None)


@lru_cache(100_000)
def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two spans in a row."""
    join = lambda a, b: a and b and (a[0] + b[0], a[1] + b[1])
    return tuple(tuple(least(join(left[p][r], right[r][q]) for r in STATES) for q in STATES) for p in STATES)


def cell_of(edits: Iterable[tuple[int, int, Entry]]) -> Cell:
    edits = list(edits)
    return tuple(tuple(least(e for p, q, e in edits if (p, q) == (first, last)) for last in STATES) for first in STATES)


def next_role(state: int) -> str:
    """The role of a turn that is inserted or given a new role after ``state``."""
    return "assistant" if state == USER else "user"


@lru_cache(1)
def insertions() -> Cell:
    """The cell of no turns at all: what insertions alone can do."""
    steps = [(p, p, (0, "")) for p in STATES] + [(p, MOVES[p, next_role(p)[0]], (COST[INSERT], INSERT)) for p in STATES]
    cell = cell_of(steps)
    while (longer := combine(cell, cell)) != cell:
        cell = longer
    return cell


@lru_cache(1000)
def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, by the first letter of its role and its fault."""
    edits = [(p, p, (COST[DELETE], DELETE)) for p in STATES]
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF_COST if fault == "truncated" else 0
        edits += [(p, MOVES[p, initial], (COST[KEEP] + extra, KEEP)) for p in STATES if (p, initial) in MOVES]
        edits += [(p, MOVES[p, next_role(p)[0]], (COST[REROLE] + extra, REROLE)) for p in STATES]
    return combine(combine(insertions(), cell_of(edits)), insertions())


def parse(cells: list[Cell]) -> Cell:
    """The cell of a whole span: neighbours are combined until one is left."""
    while len(cells) > 1:
        cells = [combine(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else insertions()


def cheapest(cells: list[Cell]) -> tuple[int, list[tuple[int, str]]]:
    """Cost of the best repair, and for each section the state it starts from and its edits."""
    reached = {START: (0, "", None)}
    for cell in cells:
        steps = [(q, (cost + e[0], edits + e[1], (path, p, e[1]))) for p, (cost, edits, path) in reached.items() for q in STATES if (e := cell[p][q])]
        reached = {q: min((s for to, s in steps if to == q), key=lambda s: s[:2]) for q in {q for q, _ in steps}}
    cost, _, path = min((s for q, s in reached.items() if q in FINAL), key=lambda s: s[:2])
    sections = []
    while path:
        path, state, edits = path
        sections.append((state, edits))
    return cost, sections[::-1]


def edited(state: int, edits: str, turns: list[dict]) -> list[dict]:
    """The turns of a section with what is done to each; deleted ones stay, marked as such."""
    out, given = [], iter(turns)
    for edit in edits:
        turn = {"role": None, "text": ""} if edit == INSERT else next(given)
        role = next_role(state) if edit in (INSERT, REROLE) else turn["role"]
        if edit != DELETE:
            state = MOVES[state, role[0]]
        out.append({"edit": edit, "role": role, "text": turn["text"]})
    return out


FAULTS = ("blank", "duplicate", "truncated")

# What is known of a section, and what is reported of a conversation.
SUMMARY = {"section": "long", "costs": "array<int>", "edits": "array<string>", "first": "string", "last": "string"}
SUMMARY |= dict.fromkeys(("low", "high", "different", "illegal", *FAULTS), "long")
REPORT = dict.fromkeys(("gaps", *FAULTS, "illegal", "cost"), "long") | {"audit": "string"}
ARROW = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}


def ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in fields.items())


def arrow(fields: dict[str, str]) -> list[tuple[str, pa.DataType]]:
    return [(name, ARROW[kind]) for name, kind in fields.items()]


def parsed_sections(turns: DataFrame) -> DataFrame:
    """One row for up to SECTION_TURNS turns of a conversation in order: the turns and what is known of them."""
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("digest", F.md5("text"))
    first = rows.groupBy("conv_id", "role", "digest").agg(F.min(F.struct(F.col("turn").isNotNull(), "turn"))["turn"].alias("first_turn"))
    same = F.col("t.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("t.role") == F.col("f.role")) & (F.col("t.digest") == F.col("f.digest"))
    seen = rows.alias("t").join(first.alias("f"), same).select("t.conv_id", "turn", "t.role", "text", (~F.col("turn").eqNullSafe(F.col("first_turn"))).alias("seen"))
    # The start of the text parts turns with the same number; copies stay together.
    ranged = seen.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 50)).sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sections are numbered in the order of the sorted partitions.
        number = TaskContext.get().partitionId() << 32
        schema = None
        held: list[dict] = []
        chars = 0
        last = None

        def summary() -> dict:
            initials = [t["role"][:1] for t in held]
            numbers = [t["turn"] for t in held if t["turn"] is not None]
            faults = [t["fault"] for t in held]
            whole = parse([turn_cell(i, f) for i, f in zip(initials, faults)])
            entries = [e or (None, None) for row in whole for e in row]
            return {
                "conv_id": held[0]["conv_id"], "turns": held, "section": number,
                "costs": [e[0] for e in entries], "edits": [e[1] for e in entries],
                "first": initials[0], "last": initials[-1],
                "low": numbers[0] if numbers else None, "high": numbers[-1] if numbers else None, "different": len(set(numbers)),
                "illegal": sum(a + b not in PAIRS for a, b in zip(initials, initials[1:])),
                **{f: faults.count(f) for f in FAULTS},
            }

        done: list[dict] = []
        for batch in batches:
            if schema is None:
                held_turns = pa.list_(pa.struct(arrow({"role": "string", "text": "string"})))
                schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("turns", held_turns), *arrow(SUMMARY)])
            for turn in batch.to_pylist():
                if held and (turn["conv_id"] != held[0]["conv_id"] or len(held) >= SECTION_TURNS or chars > SECTION_CHARS):
                    done.append(summary())
                    number, held, chars = number + 1, [], 0
                ends = turn["text"].rstrip(" \t\n\v\f\r")[-1:]
                copy = turn["seen"] or last == turn
                turn_fault = "blank" if not ends else "duplicate" if copy else None if ends in ".!?" else "truncated"
                last = turn
                held.append(turn | {"fault": turn_fault})
                chars += len(turn["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if held:
            yield pa.RecordBatch.from_pylist([summary()], schema)

    return ranged.mapInArrow(sections, f"conv_id: {kind}, turns: array<struct<role: string, text: string>>, {ddl(SUMMARY)}")


def solved(sections: Column) -> Column:
    """The best repair of each conversation, from the summaries of its sections in order."""

    @F.arrow_udf(f"{ddl(REPORT)}, sections: array<struct<section: long, state: int, edits: string>>")
    def solve(conversations: pa.Array) -> pa.Array:
        section = pa.struct([("section", pa.int64()), ("state", pa.int32()), ("edits", pa.string())])
        return pa.array(map(report, conversations.to_pylist()), pa.struct([*arrow(REPORT), ("sections", pa.list_(section))]))

    def report(sections: list[dict]) -> dict:
        cells = []
        for s in sections:
            entries = [None if cost is None else (cost, edits) for cost, edits in zip(s["costs"], s["edits"])]
            cells.append(tuple(tuple(entries[len(STATES) * p :][: len(STATES)]) for p in STATES))
        cost, chosen = cheapest(cells)
        numbered = [s for s in sections if s["different"]]
        different = sum(s["different"] for s in numbered) - sum(a["high"] == b["low"] for a, b in zip(numbered, numbered[1:]))
        borders = zip(sections, sections[1:])
        return {
            "gaps": numbered[-1]["high"] - numbered[0]["low"] + 1 - different if numbered else 0,
            **{f: sum(s[f] for s in sections) for f in FAULTS},
            "illegal": sum(s["illegal"] for s in sections) + sum(a["last"] + b["first"] not in PAIRS for a, b in borders),
            "cost": cost,
            "audit": "".join(edits for _, edits in chosen),
            "sections": [{"section": s["section"], "state": state, "edits": edits} for s, (state, edits) in zip(sections, chosen)],
        }

    return solve.asNondeterministic()(sections)


def edited_turns(state: str, edits: str, turns: str) -> Column:
    """Edit, role and text of each turn of a section."""

    @F.arrow_udf("array<struct<edit: string, role: string, text: string>>")
    def apply(state: pa.Array, edits: pa.Array, turns: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct(arrow({"edit": "string", "role": "string", "text": "string"})))
        return pa.array(map(edited, state.to_pylist(), edits.to_pylist(), turns.to_pylist()), kind)

    return apply(state, edits, turns)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations of a table with conv_id, turn, role and text.

    Turns are taken by number, those without one first, then by role and text.  A turn is
    ``blank`` without a word, a ``duplicate`` if its role and text came before, or
    ``truncated`` if it doesn't end with ``.``, ``!`` or ``?``; the first of these counts.
    Blank and duplicate turns are always deleted.  A null role or text is read as a space.
    Other columns are left aside; repeated rows are duplicates like any other; rows
    without a conv_id form one conversation.

    Returns a report with a row for each conversation (numbers missing between the first and the
    last turn, faults, neighbours whose roles don't follow each other, cost and edits), and
    the edited sections: ``turns`` lists edit, role and text in order of ``section``.
    """
    sections = stored(parsed_sections(turns))
    whole = sections.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*SUMMARY))).alias("sections"))
    best = stored(whole.select("conv_id", solved(F.col("sections")).alias("best")).select("conv_id", "best.*"))
    chosen = best.select("conv_id", F.explode("sections").alias("c")).select("c.*")
    parts = sections.select("conv_id", "section", "turns").join(chosen, "section").select("conv_id", "section", edited_turns("state", "edits", "turns").alias("turns"))
    return best.drop("sections"), parts


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations; ``section`` and ``place`` give their order."""
    _, parts = repair(turns)
    return parts.select("conv_id", "section", F.posexplode("turns").alias("place", "t")).select("conv_id", "section", "place", "t.*").where(F.col("edit") != DELETE)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of ``repair`` for each conv_id of ``conversations``, with a SHA-256 of the repaired text.

    The text has a line ``role:text`` for each turn.  A conversation without turns is sound and empty.
    """
    report, parts = repair(turns)
    left = F.filter("turns", lambda t: t["edit"] != DELETE)
    lines = F.transform(left, lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    pieces = parts.select("conv_id", "section", F.when(F.size(left) > 0, F.array_join(lines, "\n")).alias("piece"))
    kind = turns.schema["conv_id"].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, started = None, None, False
        for batch in batches:
            ids, hashes = [], []
            for conv, piece in zip(batch["conv_id"].to_pylist(), batch["piece"].to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        ids.append(current)
                        hashes.append(digest.hexdigest())
                    current, digest, started = conv, hashlib.sha256(), False
                if piece is not None:
                    digest.update(("\n" if started else "").encode() + piece.encode())
                    started = True
            id_type = batch.schema.field("conv_id").type
            yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], id_type), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    # Text of a conversation is hashed as it streams by, section by section.
    hashed = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(fingerprints, f"conv_id {kind}, repaired_sha256 string")
    every = conversations.select("conv_id").distinct()
    joined = every.join(report, every["conv_id"].eqNullSafe(report["conv_id"]), "left").drop(report["conv_id"])
    joined = joined.join(hashed, joined["conv_id"].eqNullSafe(hashed["conv_id"]), "left").drop(hashed["conv_id"])
    counts = [name for name in REPORT if name != "audit"]
    return joined.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
