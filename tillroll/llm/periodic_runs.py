"""Stretches of text that repeat the same words over and over.

A run is a stretch of words in which every word equals the one ``period`` words
before it, for at least four periods and six words; the period is the smallest such
number and no neighbouring word continues the run.

In a run every word occurs at least four times.  So a word that is rarer than that
within its segment can't be part of one and splits the segment.  Splitting goes on
until nothing changes, which leaves little of an ordinary text.  What is left is compared
with itself at each lag.  All texts of a batch are split and compared together.

For a long lag, every eighth part of it is compared first: a run leaves 24 equal samples
in a row there.  So a text of n words takes about n log n steps, and no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4  # repetitions that make a run
WORDS = 6  # its least length
SAMPLES = 8  # words compared in each long period at first
PART_BYTES = 2_000_000  # texts handled together, unless a single one is longer

RUN = "struct<start: long, length: long, period: long>"


def surviving(codes: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Positions of words that occur often enough in their segment, after splitting to stability.

    ``codes`` are numbers of words, ``segment`` never falls and tells the texts apart.
    """
    at = np.arange(len(codes))
    while len(at):
        key = segment * (codes.max() + 1) + codes[at]
        _, kind, times = np.unique(key, return_inverse=True, return_counts=True)
        kept = times[kind] >= PERIODS
        split = np.concatenate([[True], (np.diff(at[kept]) > 1) | (np.diff(segment[kept]) > 0)])[: kept.sum()]
        new = np.cumsum(split)
        long_enough = np.bincount(new, minlength=1)[new] >= WORDS
        if kept.all() and long_enough.all():
            return at
        at, segment = at[kept][long_enough], new[long_enough]
    return at


def stretches(equal: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Begin and end of each stretch of true values of at least that length."""
    edges = np.flatnonzero(np.diff(equal.view(np.int8), prepend=0, append=0))
    begin, end = edges[::2], edges[1::2]
    long_enough = end - begin >= least
    return zip(begin[long_enough].tolist(), end[long_enough].tolist())


def is_repeated(block: np.ndarray) -> bool:
    """Whether the block itself is a shorter one several times over."""
    n = left = len(block)
    for factor in range(2, n + 1):
        if factor * factor > left:
            factor = left
        if left > 1 and left % factor == 0:
            while left % factor == 0:
                left //= factor
            if np.array_equal(block[n // factor :], block[: -(n // factor)]):
                return True
        if left == 1:
            return False
    return False


def lag_scan(words: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in segments laid end to end, longest first.

    ``lengths`` count the sign that ends each segment and equals no other.
    """
    runs: list[tuple[int, int, int]] = []
    ends = np.cumsum(lengths)
    inside = np.full(len(words), -1)  # a run that holds the word
    fitting = len(lengths)  # segments with room for a run
    for lag in range(1, int(lengths[0] - 1) // PERIODS + 1):
        shortest = max(WORDS, PERIODS * lag)
        while fitting and lengths[fitting - 1] <= shortest:
            fitting -= 1
        if not fitting:
            break
        part = words[: ends[fitting - 1]]
        least, step = shortest - lag, lag // SAMPLES
        places = [(0, len(part) - lag)]
        if step > 1:
            equal, places = part[:-lag:step] == part[lag::step], []
            if np.count_nonzero(equal) < least // step:
                continue
            for begin, end in stretches(equal, least // step):
                begin, end = begin * step, (end - 1) * step
                known = inside[(begin + end + lag) // 2]
                if known >= 0:
                    start, length, period = runs[known]
                    if start <= begin and end + lag < start + length and lag % period == 0:
                        continue  # the same repetition, seen at a multiple of its period
                low, high = max(0, begin - step), min(len(part) - lag, end + step)
                # Other samples, in case the first ones kept step with a short period.
                again = part[low : high : step - 1] == part[low + lag : high + lag : step - 1]
                if any(stretches(again, least // (step - 1))):
                    places.append((low, high))
        for low, high in places:
            for begin, end in stretches(part[low:high] == part[low + lag : high + lag], least):
                start, length = low + begin, end - begin + lag
                if not is_repeated(part[start : start + lag]):
                    inside[start : start + length] = len(runs)
                    runs.append((start, length, lag))
    return runs


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for words in texts for w in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    at = surviving(codes, text)
    if not len(at):
        return found
    first = np.flatnonzero(np.concatenate([[True], (np.diff(at) > 1) | (np.diff(text[at]) > 0)]))
    lengths = np.diff(np.append(first, len(at)))
    order = np.argsort(-lengths, kind="stable")
    pieces = [np.append(codes[at[first[s]] : at[first[s]] + lengths[s]], -1 - s) for s in order]
    starts = np.cumsum([0, *map(len, pieces)])
    begins = np.cumsum(sizes) - sizes
    for start, length, period in lag_scan(np.concatenate(pieces).astype(np.int32), lengths[order] + 1):
        piece = np.searchsorted(starts, start, side="right") - 1
        word = at[first[order[piece]]] + start - starts[piece]
        found[text[word]].append((int(word - begins[text[word]]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words with each run reduced to its first period, joined by single spaces."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
    return b" ".join(words)


def repetitions(text: Column) -> Column:
    """A struct with the ``runs`` of each whole text and the ``collapsed`` text without their repetitions.

    Words are what stands between ASCII white space; runs number them from 0 and are
    sorted by start and period.  A null, empty or blank text has no runs and
    collapses to an empty one.
    """

    @F.arrow_udf(f"runs array<{RUN}>, collapsed string")
    def scan(column: pa.Array) -> pa.Array:
        runs: list[list[tuple[int, int, int]]] = []
        collapsed: list[bytes] = []
        part: list[list[bytes]] = []
        size = 0

        def finish() -> None:
            found = find_runs(part)
            runs.extend(found)
            collapsed.extend(map(collapse, part, found))

        for value in column.cast(pa.binary()).to_pylist():
            part.append((value or b"").split())
            size += len(value or b"")
            if size > PART_BYTES:
                finish()
                part, size = [], 0
        finish()
        flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3).T
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        structs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in flat], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    # Not to be evaluated again for each field that is read.
    return scan.asNondeterministic()(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with the most repetitions, and fingerprints of all results.

    ``docs`` has doc_id and text.  Of runs with equally many repetitions the first counts,
    then the one with the shorter period.  The fingerprints (SHA-256 of the listed runs and
    of the collapsed text) show whether two versions of a document differ in them.
    """
    found = docs.select("doc_id", repetitions(F.col("text")).alias("r")).select("doc_id", "r.*")
    repeated = lambda r: r["length"] / r["period"]
    best = F.array_max(F.transform("runs", lambda r: F.struct(repeated(r).alias("times"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r["length"].alias("length"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), listed.alias("listed"), "collapsed").select(
        "doc_id",
        "n_runs",
        (-F.col("best.before")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.shorter")).alias("period"),
        F.expr("1000 * best.length div -best.shorter").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
