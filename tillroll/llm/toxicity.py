"""Toxicity by a weighted lexicon.

A text is folded first: lower case, look-alike letters of other scripts and
digits or signs inside words back to plain letters, everything else to single
spaces.  An Aho-Corasick automaton then finds all lexicon entries in one sweep.
An entry is a whole word (" word ") or a word's beginning (" wor"); the longest
entry at a word decides, so that a longer, harmless phrase or word excuses a
toxic shorter one.  The summed weights are set against the text's length.

Lexicon and scale are learned from labelled texts.  Null and empty texts get the
score of a text without any match.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

# Letters that look like Latin ones, and the Latin letters they stand for.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏвкмнтαοερικντυχ", "aeopcyxijsdhlbkmhtaoepikvtux"))
# Digits and signs used for letters inside words.
SUBSTITUTES = dict(zip("0134578@$!", "oieastbasi"))

MAX_TRAINING_TEXTS = 20_000  # labelled texts that the lexicon is learned from
MAX_ENTRIES = 5_000
PREFIXES = range(4, 9)  # lengths of word beginnings that may become entries

_inside = re.compile(r"(?<=[^\W\d_])[0134578@$!]+(?=[^\W\d_])|\b[0134578@$]+(?=[^\W\d_]{2})")
_other = re.compile(r"[\W\d_]+")
_letters = str.maketrans(LOOKALIKES)
_signs = str.maketrans(SUBSTITUTES)


def fold(text: str | None) -> str:
    """Plain lower-case words, one space before, between and after them."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(_letters)
    text = _inside.sub(lambda m: m[0].translate(_signs), text)
    return f" {_other.sub(' ', text).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Entries with their weights (0 excuses), and the scale from matches to a score."""

    weights: dict[str, float]
    scale: tuple[float, ...]


def automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, (len(entry), weight))
    if weights:
        found.make_automaton()
    return found


def features(folded: str, lexicon: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Constant, summed weight per root of the length, and summed weight per word, both damped."""
    words = max(1, folded.count(" ") - 1)
    longest: dict[int, tuple[int, float]] = {}
    if len(lexicon):
        for end, (length, weight) in lexicon.iter(folded):
            start = end - length + 1
            if length > longest.get(start, (0, 0))[0]:
                longest[start] = (length, weight)
    total = covered = 0.0
    for start in sorted(longest):
        length, weight = longest[start]
        if start >= covered:  # a phrase also covers the words inside it
            total += weight
            covered = start + length - 1
    return 1.0, float(np.log1p(total / words**0.5)), float(np.log1p(20 * total / words))


def entry_counts(texts: DataFrame) -> DataFrame:
    """For each possible entry: texts that hold it, by label.  ``texts`` has text and toxic."""

    def counts(batches):
        held = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = set(fold(text).split())
                held[toxic].update([f" {w} " for w in words])
                held[toxic].update({f" {w[:k]}" for w in words for k in PREFIXES if len(w) > k})
        for label, found in enumerate(held):
            entries, n = pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())
            none = pa.array(np.zeros(len(n), np.int64))
            yield pa.RecordBatch.from_arrays([entries, *((none, n) if label else (n, none))], ["entry", "clean", "toxic"])

    parts = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(counts, "entry string, clean long, toxic long")
    return parts.groupBy("entry").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS, max_entries: int = MAX_ENTRIES) -> Lexicon:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1; others are left out).

    At most ``max_texts`` labels are used, those with the lowest hash of doc_id,
    so the same ones are picked each time.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    # At most max_texts pairs of numbers, so one side is always small enough to broadcast.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    by_label = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(by_label) < 2:
        return Lexicon({}, (-4.0, 0.0, 0.0))
    share = lambda count, label: (F.col(count) + 0.5) / (by_label[label] + 1.0)
    counted = stored(entry_counts(texts).withColumn("weight", F.log(share("toxic", 1) / share("clean", 0))))
    strong = counted.where((F.col("toxic") >= 3) & (F.col("weight") > 1.5)).orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "entry")
    weights = {r.entry: r.weight for r in strong.limit(max_entries).collect()}
    # Words that are harmless although a toxic beginning fits them.
    stems = [e for e in weights if not e.endswith(" ")]
    begins = F.lit(False)
    for k in sorted({len(s) for s in stems}):
        begins = begins | F.substring("entry", 1, k).isin([s for s in stems if len(s) == k])
    excused = counted.where(F.col("entry").endswith(" ") & (F.col("clean") >= 3) & (F.col("weight") < 0.5) & begins)
    weights |= {r.entry: 0.0 for r in excused.orderBy(F.desc("clean"), "entry").limit(max_entries).collect()}
    rows = texts.select(_features(F.col("text"), weights).alias("x"), "toxic").collect()
    return Lexicon(weights, tuple(map(float, _logistic(np.array([r.x for r in rows]), np.array([float(r.toxic) for r in rows])))))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method on a few features."""
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


def _features(text: Column, weights: dict[str, float]) -> Column:
    built: list = []

    @F.arrow_udf("array<double>")
    def measured(column: pa.Array) -> pa.Array:
        if not built:
            built.append(automaton(weights))
        return pa.array([features(fold(t), built[0]) for t in column.to_pylist()], pa.list_(pa.float64()))

    return measured.asNondeterministic()(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 (clean) to 1 (toxic) of each whole text."""
    weighted = F.transform(F.arrays_zip(_features(text, lexicon.weights).alias("x"), F.array(*map(F.lit, lexicon.scale)).alias("w")), lambda t: t["x"] * t["w"])
    return 1 / (1 + F.exp(-F.aggregate(weighted, F.lit(0.0), lambda a, b: a + b)))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with their own columns only."""
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"), toxicity(F.col(f"`{text}`"), lexicon).alias("s"))
    return scored.where(F.col("s") < threshold).select(*[F.col(f"d.`{c}`") for c in docs.columns])
