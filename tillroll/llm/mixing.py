"""Mixing sources to target weights.

The words of each source, in a random but fixed order of its documents, are cut
into blocks of equal length.  Each output shard draws how many blocks it takes
from each source; the draws are multinomial given the totals, so the whole mix
ends on its targets.  A source's slots run through a pseudorandom permutation of
its block numbers, once through all blocks before any is used again.

The permutation can be inverted, so each document works out from its own block
numbers which slots use it: blocks and slots are joined by index without moving
either.  Null texts have no words.  Documents without a source are a source of
their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.running_totals import cell_totals, hashed_key, with_cells, with_running_total
from tillroll.sources.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
WEIGHTS = (3, 1, 2)


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sizes: list[int], weights: list[float], share: float = 1.5, most: float = 2.0) -> list[float]:
    """Split ``share`` of all words by weight; none gets over ``most`` times its size.

    What a source can't take is shared out again among the others.
    """
    targets = [0.0] * len(sizes)
    left, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most * sizes[i]}
        if not full:
            for i in free:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = most * sizes[i]
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def draw_shards(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Slots that each shard (row) takes from each source (column); columns add up to ``slots``."""
    rng = np.random.default_rng(seed)
    left, drawn = np.array(slots, np.int64), []
    for k in range(shards, 0, -1):
        # A binomial share of every source: together a multinomial draw for this shard.
        drawn.append(rng.binomial(left, 1 / k))
        left = left - drawn[-1]
    return np.array(drawn)


def multiplier(n: int) -> int:
    """A factor without common divisor with ``n``, near its golden section, that can't overflow."""
    a = max(1, min(int(n * 0.618), (1 << 62) // max(1, n)))
    while math.gcd(a, n) != 1:
        a -= 1
    return a


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS, seed: int = 1) -> DataFrame:
    """Add to each document what the mix takes from it.

    ``size`` and ``source_size`` count words, ``target`` is the source's.  ``taken``
    lists (shard, slot, start, words): a run of ``words`` words from word ``start``
    on, put into a slot of an output shard.  Columns of these names are replaced.  One row
    per source is held by the driver, since each needs a weight.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    payload = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    sized = docs.select(payload, F.col("source").alias("_source"), word_count().alias("size"), hashed_key("doc_id").alias("_key"))
    sized = with_cells(sized, docs.count())
    totals = stored(cell_totals(sized, "_source", "size"))
    sources = {r["_source"]: r.words for r in totals.groupBy("_source").agg(F.sum("_sum").alias("words")).collect()}
    names = sorted((s for s in sources if s is not None)) + [None] * (None in sources)
    sizes = [sources[s] for s in names]
    targets = target_words(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))])
    blocks = [math.ceil(s / block_words) for s in sizes]
    slots = [round(t * n / s) if s else 0 for t, n, s in zip(targets, blocks, sizes)]
    ends = np.cumsum(draw_shards(slots, shards, seed), axis=0)
    plan = [
        (i, name, size, float(target), n, slot, pow(multiplier(n), -1, n) if n > 1 else 0, [int(e) for e in ends[:, i]])
        for i, (name, size, target, n, slot) in enumerate(zip(names, sizes, targets, blocks, slots))
    ]
    schema = "_nr int, _name string, source_size long, target double, _blocks long, _slots long, _factor long, _ends array<long>"
    plan = F.broadcast(docs.sparkSession.createDataFrame(plan, schema))  # one row per source

    by_source = lambda rows: rows.join(plan, F.col("_source").eqNullSafe(F.col("_name"))).drop("_source", "_name")
    numbered = by_source(totals).select("_nr", "_cell", "_sum")
    placed = with_running_total(by_source(sized), numbered, "_nr", "size", "_first")

    size, first = F.col("size"), F.col("_first")
    numbers = F.when(size > 0, F.sequence(F.floor(first / block_words), F.floor((first + size - 1) / block_words))).otherwise(F.array().cast("array<long>"))

    def uses(block):
        start = F.greatest(block * block_words - first, F.lit(0))
        end = F.least((block + 1) * block_words - first, size)
        at = _times_modulo(block, F.col("_factor"), F.col("_blocks"))
        return F.transform(
            F.filter(F.array(at, at + F.col("_blocks")), lambda slot: slot < F.col("_slots")),
            lambda slot: F.struct(
                F.size(F.filter("_ends", lambda e: e <= slot)).alias("shard"), slot.alias("slot"), start.alias("start"), (end - start).alias("words")
            ),
        )

    return placed.select("doc.*", "size", "source_size", "target", F.flatten(F.transform(numbers, uses)).alias("taken"))


def _times_modulo(a: Column, b: Column, n: Column) -> Column:
    """a * b modulo n in whole numbers, through a type wide enough for the product."""
    wide = "decimal(19,0)"
    return ((a.cast(wide) * b.cast(wide)) % n.cast(wide)).cast("long")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: each holds the words taken from it, and stands twice if some are taken twice.

    Columns are those of ``docs``; ``n_chars``, if there, is counted again.
    """
    columns = docs.columns

    @F.arrow_udf("array<string>")
    def copies(texts: pa.Array, taken: pa.Array) -> pa.Array:
        return pa.array([cut_copies(t, p) for t, p in zip(texts.to_pylist(), taken.to_pylist())], pa.list_(pa.string()))

    renamed = docs.select(*[F.col(f"`{c}`") for c in ("doc_id", "source", "text")], F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_whole"))
    taken = mix(renamed, **options).select("_whole", F.explode(copies("text", "taken")).alias("_text"))
    out = {c: F.col(f"_whole.`{c}`").alias(c) for c in columns} | {"text": F.col("_text").alias("text")}
    if "n_chars" in columns:
        out["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return taken.select(*out.values())


def cut_copies(text: str | None, taken: list[dict]) -> list[str]:
    """The first and the second copy of a text, each with the words that it takes; none if there are none."""
    runs: list[list[list[int]]] = [[], []]
    seen: set[int] = set()
    for use in sorted(taken, key=lambda u: (u["start"], u["slot"])):
        copy = runs[use["start"] in seen]
        seen.add(use["start"])
        if copy and copy[-1][1] == use["start"]:
            copy[-1][1] += use["words"]
        else:
            copy.append([use["start"], use["start"] + use["words"]])
    out = []
    for copy in filter(None, runs):
        words = split_at_words(text or "")
        out.append("\n".join(text[words[a][0] if a else 0 : words[b - 1][1] if b < len(words) else None] for a, b in copy))
    return out


def split_at_words(text: str) -> list[tuple[int, int]]:
    """Start and end of each word in the text."""
    import re

    return [m.span() for m in re.finditer(WORD, text)]
