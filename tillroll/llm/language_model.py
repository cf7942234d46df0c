"""A hashed maximum-entropy language model, scored in numpy batches.

The probability of a word is factored into two steps of 64 choices: its class, which goes by
its ending, and its place in the class.  Each step is a softmax that starts from the corpus
counts and adds weights of hashed features of the context: the last word, and the one before
it, skipping the last.  Words that share a place have their smoothed share of it in the corpus.

Counts cover the whole corpus and stay distributed.  Only the most frequent words go
to every task; the others are joined with their counts after the softmax is done.
The weights are trained on all texts, each read once: in each round parallel tasks take gradient
steps over their part, and their changes are averaged.

Texts are read as words between white space, A to Z in lower case, followed by an end
mark.  A null text is empty and consists of its end mark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

END = b"\n"  # never part of a word
SIDE = 64  # classes, and places in a class
DEPTH = 2  # choices that lead to a word's place
PLACES = SIDE**DEPTH
ROW_BITS = 16
ROWS = 2**ROW_BITS  # hashed pairs of a context feature and a choice
FEATURES = 2
MAX_LOGIT = 80  # its exponential is still a finite float
FREQUENT_WORDS = 50_000  # words whose counts every task holds
ROUNDS, STEP = 2, 0.5
TASK_WORDS = 2_000_000  # a training task's share, so that texts outweigh the weights it sends
BLOCK = 512  # rows of the weights that are averaged together
BATCH = 8192
PART = 200  # texts whose features are held at a time
FLUSH = 500_000  # different words that a task counts before it hands them on

_odd = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def words_of(text: str | None) -> list[bytes]:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def class_of(word: bytes) -> int:
    """Words with the same ending share a class."""
    return crc32(word[-2:]) % SIDE


def place_of(word: bytes) -> int:
    """The class and, within it, one of SIDE places."""
    return class_of(word) * SIDE + crc32(word) % SIDE


def word_counts(texts: DataFrame) -> DataFrame:
    """word, place and n of every different word in a table with ``text``."""

    def emit(counts: Counter) -> pa.RecordBatch:
        places = pa.array([place_of(w) for w in counts], pa.int32())
        columns = [pa.array(counts.keys(), pa.binary()), places, pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "place", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(words_of(text))
                if len(counts) > FLUSH:
                    yield emit(counts)
                    counts.clear()
        yield emit(counts)

    return texts.select("text").mapInArrow(count, "word binary, place int, n long").groupBy("word", "place").agg(F.sum("n").alias("n"))


class Codes(dict):
    """Numbers of words; a new word gets the next number, its place and its hash."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words))))
        self.words, self.known = list(words), len(words)
        self.places, self.hashes = [place_of(w) for w in words], [crc32(w) for w in words]

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self.words)
        self.words.append(word)
        self.places.append(place_of(word))
        self.hashes.append(crc32(word))
        return code

    def forget_new(self) -> None:
        for word in self.words[self.known :]:
            del self[word]
        del self.words[self.known :], self.places[self.known :], self.hashes[self.known :]


def contexts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashed features of each word's context, from the hashes of the words before it.

    ``starts`` are the positions at which texts begin.
    """
    n = len(hashes)
    place = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    last, second = (np.where(place >= i, np.roll(hashes, i) + 1, 0).astype(np.uint64) for i in (1, 2))
    keys = np.stack([last, second], axis=1)
    return (keys * np.uint64(FEATURES) + np.arange(FEATURES, dtype=np.uint64)) * _odd[1]


def choices(features: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each step to the places: number of the choice, rows of the weights, and what is chosen."""
    for k in range(DEPTH):
        above, chosen = np.divmod(places // SIDE ** (DEPTH - k - 1), SIDE)
        choice = (SIDE**k - 1) // (SIDE - 1) + above
        mixed = features + (choice.astype(np.uint64) * _odd[2])[:, None]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _odd[0]
        yield choice, (mixed >> np.uint64(64 - ROW_BITS)).astype(np.uint16), chosen


def prior_of(sizes: np.ndarray) -> np.ndarray:
    """Logits of all choices by the corpus alone; ``sizes`` are the smoothed counts of the places."""
    steps = [sizes.reshape(SIDE ** (k + 1), -1).sum(axis=1).reshape(-1, SIDE) for k in range(DEPTH)]
    logits = np.log(np.concatenate(steps) + 1)
    return (logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))).astype(np.float32)


@dataclass
class Weights:
    """The logits of each choice by the corpus, and what the features of a context add to them."""

    prior: np.ndarray  # choices x SIDE
    table: np.ndarray  # ROWS x SIDE

    @staticmethod
    def zero(prior: np.ndarray) -> Weights:
        return Weights(prior, np.zeros((ROWS, SIDE), np.float32))

    def logits(self, choice: np.ndarray, rows: np.ndarray) -> np.ndarray:
        out = self.prior.take(choice, axis=0)
        for i in range(FEATURES):
            out += self.table.take(rows[:, i], axis=0)
        return np.minimum(out, MAX_LOGIT, out=out)

    def log_probability(self, features: np.ndarray, places: np.ndarray) -> np.ndarray:
        """log10 of the probability of each place in its context."""
        out = np.zeros(len(places))
        for at in range(0, len(places), BATCH):
            part = slice(at, at + BATCH)
            for choice, rows, chosen in choices(features[part], places[part]):
                logits = self.logits(choice, rows)
                out[part] += logits[np.arange(len(chosen)), chosen]
                out[part] -= np.log(np.exp(logits, out=logits).sum(axis=1))
        return out / np.log(10)

    def learn(self, features: np.ndarray, places: np.ndarray, seen: np.ndarray) -> None:
        """One pass of gradient steps; ``seen`` holds the squared gradients of each row, which damp later steps."""
        for at in range(0, len(places), BATCH):
            part = slice(at, at + BATCH)
            for choice, rows, chosen in choices(features[part], places[part]):
                error = self.logits(choice, rows)
                np.exp(error, out=error)
                error /= -error.sum(axis=1, keepdims=True)
                error[np.arange(len(chosen)), chosen] += 1
                touched, gradient = sum_by_row(rows, error)
                seen[touched] += np.einsum("ij,ij->i", gradient, gradient)
                self.table[touched] += gradient * (STEP / np.sqrt(seen[touched] + 1))[:, None]


def sum_by_row(rows: np.ndarray, values: np.ndarray, layers: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ``rows`` and, for each, the sum of ``values`` over the lines that hold it.

    First lines are added for all numbers together, then second lines, and so on; the few
    numbers with still more lines are finished one by one.
    """
    order = np.argsort(rows, axis=None, kind="stable")
    flat = rows.reshape(-1)[order]
    lines = order // rows.shape[1]
    first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    times = np.diff(np.append(first, len(flat)))
    by_times = np.argsort(-times, kind="stable")
    first, times = first[by_times], times[by_times]
    total = values.take(lines[first], axis=0)
    for layer in range(1, layers):
        more = np.searchsorted(-times, -layer)
        total[:more] += values.take(lines[first[:more] + layer], axis=0)
    for i in range(np.searchsorted(-times, -layers)):
        total[i] += values.take(lines[first[i] + layers : first[i] + times[i]], axis=0).sum(axis=0)
    return flat[first], total


def train(texts: DataFrame, prior: np.ndarray, words: int, frequent: list[bytes]) -> Weights:
    """Train on all texts, of so many words: each round takes its share of them in parallel tasks."""
    weights = Weights.zero(prior)
    tasks = -(-words // (ROUNDS * TASK_WORDS)) or 1

    def mean(block: pa.Table) -> pa.Table:
        # A row's change is averaged over the tasks that met its features, so rare contexts keep their weight.
        total, met = np.zeros((BLOCK, SIDE)), np.full((BLOCK, 1), 1e-9)
        for n, change in zip(block["words"].to_pylist(), block["change"].to_pylist()):
            change = np.frombuffer(change, np.float16).reshape(BLOCK, SIDE).astype(float)
            total += n * change
            met += n * change.any(axis=1, keepdims=True)
        return pa.table({"block": block["block"][:1], "change": pa.array([(total / met).astype(np.float32).tobytes()])})

    for turn in range(ROUNDS):
        start = weights

        def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, codes, words = Weights(start.prior, start.table.copy()), Codes(frequent), 0
            seen = np.zeros(ROWS, np.float32)
            for batch in batches:
                for at in range(0, batch.num_rows, PART):
                    texts = [words_of(t) for t in batch["text"].slice(at, PART).to_pylist()]
                    lengths = np.array([len(t) for t in texts])
                    code = np.fromiter((codes[w] for t in texts for w in t), np.int64, lengths.sum())
                    own.learn(contexts(np.array(codes.hashes)[code], np.cumsum(lengths) - lengths), np.array(codes.places)[code], seen)
                    words += len(code)
                    codes.forget_new()
            if words:
                change = (own.table - start.table).astype(np.float16).reshape(-1, BLOCK * SIDE)
                columns = np.arange(len(change)), np.full(len(change), words), [c.tobytes() for c in change]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "words", "change"])

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text").coalesce(tasks)
        changes = share.mapInArrow(improve, "block long, words long, change binary")
        weights = Weights(prior, start.table.copy())
        for r in changes.groupBy("block").applyInArrow(mean, "block long, change binary").collect():  # ROWS / BLOCK rows
            weights.table[r.block * BLOCK : (r.block + 1) * BLOCK] += np.frombuffer(r.change, np.float32).reshape(BLOCK, SIDE)
    return weights


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score each row of ``docs`` by a model learned from ``training``; both have doc_id and text.

    Adds n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability by smoothed word counts alone) and score (log10 probability by the
    model); keeps all other columns but text, and replaces those of the same names.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    counts = stored(word_counts(training))
    sizes = counts.groupBy("place").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()  # at most PLACES rows
    tokens, vocabulary = (int(sizes[c].to_numpy().sum()) for c in ("n", "words"))
    in_place = np.zeros(PLACES)
    in_place[sizes["place"].to_numpy()] = sizes["n"].to_numpy() + sizes["words"].to_numpy()
    prior, in_place = prior_of(in_place), np.log10(in_place + 1)
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()
    words = [bytes(r.word) for r in frequent]
    weights = train(training, prior, tokens, words)
    log_counts = np.log10(np.array([r.n for r in frequent], float) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(words)
        for batch in batches:
            for at in range(0, batch.num_rows, PART):
                yield part_scores(batch.slice(at, PART), codes)
                codes.forget_new()

    def part_scores(batch: pa.RecordBatch, codes: Codes) -> pa.RecordBatch:
        texts = [words_of(t) for t in batch["text"].to_pylist()]
        lengths = np.array([len(t) for t in texts])
        starts = np.cumsum(lengths) - lengths
        code = np.fromiter((codes[w] for t in texts for w in t), np.int64, lengths.sum())
        places = np.array(codes.places)[code]
        in_context = weights.log_probability(contexts(np.array(codes.hashes)[code], starts), places) - in_place[places]
        known = code < codes.known
        counted = np.where(known, np.append(log_counts, 0)[np.minimum(code, codes.known)], 0)
        rare, rare_n = [], []
        for start, n in zip(starts, lengths):
            part = code[start : start + n]
            new, times = np.unique(part[part >= codes.known], return_counts=True)
            rare.append([codes.words[i] for i in new])
            rare_n.append(times)
        sums = [np.add.reduceat(v, starts) for v in (known.astype(np.int64), counted, in_context)]
        columns = [batch["row"], pa.array(lengths), *map(pa.array, sums), pa.array(rare, pa.list_(pa.binary())), pa.array(rare_n, pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["row", "n_tokens", "n_known", "counted", "in_context", "rare", "rare_n"])

    fields = "n_tokens long, n_known long, counted double, in_context double, rare array<binary>, rare_n array<long>"
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    schema = f"row {docs.select(row.alias('row')).schema['row'].dataType.simpleString()}, {fields}"
    scored = stored(docs.select(row.alias("row"), "text").mapInArrow(score, schema).withColumn("id", F.monotonically_increasing_id()))

    hashed = F.xxhash64("word").alias("hash")
    rare = scored.select("id", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_n").alias("times"))).alias("r")).select("id", F.xxhash64("r.word").alias("hash"), "r.times")
    found = rare.join(counts.select(hashed, "n"), "hash")
    late = found.groupBy("id").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_counted"))
    n_known = F.col("n_known") + F.coalesce("more_known", F.lit(0))
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    return scored.join(late, "id", "left").select(
        "row.*",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1))).alias("base_score"),
        (counted + F.col("in_context")).alias("score"),
    )
