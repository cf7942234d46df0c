"""Near duplicates by weighted MinHash over runs of five words.

A text is the multiset of its five-word runs (a shorter text is a single run).  Its
signature comes from Poisson processes: each run has one per doubling of its count,
the arrivals of a process fall on random signature positions, and a position keeps
the earliest arrival.  Two texts agree at a position with the probability of their
multiset Jaccard similarity, and the time doesn't depend on the signature's length
times the number of runs.

Texts that agree on a band of positions are candidates.  They are compared with the
most central member of their bucket first, then with members of its other classes, and
every link is verified on the texts themselves.  This joins most copies with few
comparisons.  Where a bucket still holds several classes, an exact join on rare runs
finds every pair of its texts that can be similar enough, so that no link is missed.

A text's 64-bit hash stands for it throughout, so exact copies are one text.  Null
texts and texts without words count as empty ones, which are copies of each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import stored

RUN = 5
BANDS, ROWS = 24, 6
SIMILARITY = 0.8
FEW_CLASSES = 8  # buckets with up to so many classes are compared class by class
QUICK_TURNS = 2  # comparisons with single members, before the exact join finds what they missed
BREAKS = r"[\x20\x09-\x0D]+"

_step = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_runs(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs and the number of the text that each belongs to.

    ``words`` holds the word hashes of all texts in a row, ``lengths`` their number per text.
    """
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)
    left = ends[text] - np.arange(len(words))  # words up to the text's end
    runs = np.zeros(len(words), np.uint64)
    for i in range(RUN):
        runs = _mixed(runs * np.uint64(31) + np.where(left > i, np.roll(words, -i), np.uint64(i + 1)))
    whole = (left >= RUN) | ((lengths[text] < RUN) & (left == lengths[text]))
    return runs[whole], text[whole]


def signatures(runs: np.ndarray, text: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """Earliest arrival per text and signature position; infinite for texts without runs."""
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(first)
    counts = np.diff(np.append(starts, len(runs)))
    runs, text = runs[starts], text[starts]
    weight = np.bincount(text, counts, texts)
    best = np.full(texts * size, np.inf)
    # By this time all positions of a text are hit, but for 1 text in 150.
    until = np.divide(size * (np.log(size) + 5), weight, out=np.zeros(texts), where=weight > 0)
    open_texts = weight > 0
    while open_texts.any():
        chosen = open_texts[text]
        _arrivals(runs[chosen], text[chosen], counts[chosen], until, best, size)
        open_texts &= np.isinf(best.reshape(texts, size)).any(axis=1)
        until = until * 2
    return best.reshape(texts, size)


def _arrivals(runs, text, counts, until, best, size) -> None:
    level = 0
    while len(runs):
        # Counts from low to high belong to this level, one process at a rate of their number.
        low, high = (2 ** (level - 1), 2**level) if level else (0, 1)
        state, at, who, top = _mixed(runs ^ np.uint64(level)), np.zeros(len(runs)), text, counts
        while len(state):
            state = state + _step
            drawn = _mixed(state)
            at = at - np.log1p((drawn >> np.uint64(11)) * -(2.0**-53)) / (high - low)
            on = at <= until[who]
            state, at, who, top, drawn = state[on], at[on], who[on], top[on], drawn[on]
            place = who * size + (drawn & np.uint64(2047)).astype(np.int64) % size
            if high - low > 1:  # an arrival belongs to one of the level's counts; is it reached?
                reached = low + (_mixed(drawn) % np.uint64(high - low)).astype(np.int64) < top
                np.minimum.at(best, place[reached], at[reached])
            else:
                np.minimum.at(best, place, at)
        more = counts > high
        runs, text, counts, level = runs[more], text[more], counts[more], level + 1


def _hashed_words(texts: DataFrame) -> DataFrame:
    words = F.filter(F.split("text", BREAKS), lambda w: w != "")
    return texts.select("node", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))


def band_keys(docs: DataFrame) -> DataFrame:
    """Each text's ``node`` with one ``key`` per band; texts that share a key are candidates."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                words = part["words"]
                lengths = np.diff(words.offsets.to_numpy())
                runs, text = word_runs(words.flatten().to_numpy().view(np.uint64), lengths)
                signed = signatures(runs, text, len(lengths))
                filled = np.isfinite(signed[:, 0])
                bands = signed[filled].view(np.uint64).reshape(-1, BANDS, ROWS)
                key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                for i in range(ROWS):
                    key = _mixed(key * np.uint64(31) + bands[:, :, i])
                nodes = np.repeat(part["node"].to_numpy()[filled], BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(key.reshape(-1).view(np.int64))], ["node", "key"])

    return _hashed_words(docs).mapInArrow(keys, "node long, key long")


def counted_runs(texts: DataFrame) -> DataFrame:
    """Each text's different runs with their count ``n`` and the text's ``size`` in runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                words = part["words"]
                lengths = np.diff(words.offsets.to_numpy())
                runs, text = word_runs(words.flatten().to_numpy().view(np.uint64), lengths)
                order = np.lexsort((runs, text))
                runs, text = runs[order], text[order]
                new = np.ones(len(runs), bool)
                new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                size = np.bincount(text, minlength=len(lengths))
                columns = part["node"].to_numpy()[text[first]], runs[first].view(np.int64), np.diff(np.append(first, len(runs))), size[text[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "run", "n", "size"])

    return _hashed_words(texts).mapInArrow(count, "node long, run long, n long, size long")


def similar_across_classes(texts: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a < b) of texts of different classes that can reach the threshold.

    ``texts`` has node and text, ``roots`` the class (root) of each node.  With the
    runs of all texts in one order, two texts that share s of their x and y runs share
    one among the first x - s + 1 and y - s + 1.  Rare runs come first in the order, so
    that texts which only have a common template don't meet.
    """
    runs = stored(counted_runs(texts))
    often = runs.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    shared = stored(runs.join(stored(often), "run"))
    # Runs of one text only stand first; nothing can meet there.
    own = F.col("size") - F.sum("n").over(Window.partitionBy("node"))
    before = F.sum("n").over(Window.partitionBy("node").orderBy("texts", "run")) - F.col("n")
    placed = shared.select("node", "run", "size", (own + before).alias("before"))
    # A little below the exact bounds, so that rounding never costs a pair.
    least = lambda sizes: F.ceil(sizes * (threshold / (1 + threshold)) - 1e-6)
    placed = placed.where(F.col("before") <= F.col("size") - F.ceil(F.col("size") * threshold - 1e-6))
    placed = stored(placed.join(roots, "node"))
    by_class = placed.groupBy("run", "root").agg(F.count(F.lit(1)).alias("n"))
    split = by_class.groupBy("run").agg(F.count(F.lit(1)).alias("classes"), F.max_by("root", F.struct("n", "root")).alias("largest"))
    placed = stored(placed.join(stored(split.where("classes > 1").drop("classes")), "run"))

    # The longer text x may look further into its runs than the shorter one y.
    x = placed.select("run", "largest", *[F.col(c).alias(f"x_{c}") for c in ("node", "root", "size", "before")])
    y = placed.where(F.col("before") <= F.col("size") - least(2 * F.col("size")))
    y = y.select("run", F.col("largest").alias("y_largest"), *[F.col(c).alias(f"y_{c}") for c in ("node", "root", "size", "before")])
    needed = least(F.col("x_size") + F.col("y_size"))
    longer = F.struct("x_size", "x_node") > F.struct("y_size", "y_node")
    fits = longer & (F.col("x_root") != F.col("y_root")) & (F.col("x_size") - F.col("x_before") >= needed) & (F.col("y_size") - F.col("y_before") >= needed)
    # Texts of a run's largest class don't meet each other.
    others = x.where("x_root != largest").join(y, "run").where(fits)
    largest = x.where("x_root = largest").join(y.where("y_root != y_largest"), "run").where(fits)
    return others.union(largest).select(F.least("x_node", "y_node").alias("a"), F.greatest("x_node", "y_node").alias("b")).distinct()


def similarity(a: Counter, b: Counter) -> float:
    """Multiset Jaccard similarity."""
    if len(a) > len(b):
        a, b = b, a
    shared = sum(min(n, b[run]) for run, n in a.items() if run in b)
    return shared / max(1, a.total() + b.total() - shared)


def run_counts(text: str) -> Counter:
    words = text.encode("utf-8", "surrogatepass").split()
    return Counter(zip(*(words[i:] for i in range(RUN)))) if len(words) >= RUN else Counter([tuple(words)])


def verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough.  ``texts`` has node and text."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts = None, Counter()
        for batch in batches:
            good = []
            for a, left, right in zip(batch["a"].to_pylist(), batch["left"].to_pylist(), batch["right"].to_pylist()):
                if a != last:
                    last, counts = a, run_counts(left)
                good.append(similarity(counts, run_counts(right)) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    right = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
    both = right.join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
    return both.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked node with its component's smallest node.

    Every round hangs the neighbours of a node under the smallest of them, first
    the larger neighbours and then the smaller ones, until all hang under one.
    """
    links = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
        either = links.select(F.col("high").alias("x"), F.col("low").alias("y")).union(links.select("low", "high"))
        lowest = stored(either.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("root")))
        hung = links.join(lowest, links.low == lowest.x).select("high", F.col("root").alias("low"))
        hung = stored(hung.union(lowest.where("x > root").select("x", "root")).distinct())
        lowest = stored(hung.groupBy("high").agg(F.min("low").alias("root")))
        again = hung.join(lowest, "high").where("low > root").select("low", "root")
        links = stored(again.union(lowest.select("high", "root")).toDF("high", "low").distinct())


def _in_split_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members, with their class, of buckets that still hold several classes."""
    rooted = members.join(roots, "node", "left").select("key", "node", "central", F.coalesce("root", "node").alias("root"))
    split = rooted.groupBy("key").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s").select("key")
    return stored(rooted.join(stored(split), "key"))


def _between_classes(rooted: DataFrame, turn: int) -> DataFrame:
    """Pairs (a < b) to compare first in buckets that still hold several classes.

    With few classes, each text meets one member of every other class.  With many,
    all texts meet one member of one class, another in each turn, so the pairs
    grow with the bucket's size and not with its square.
    """
    order = F.struct(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(4)), F.col("central"), F.col("node"))
    chosen = rooted.groupBy("key", "root").agg(F.max(order).alias("best"))
    chosen = stored(chosen.select("key", F.col("root").alias("other"), "best", F.col("best.node").alias("a")))
    by_bucket = stored(chosen.groupBy("key").agg(F.count(F.lit(1)).alias("classes"), F.max("best").alias("top")))
    centres = chosen.join(by_bucket, "key").where((F.col("classes") <= FEW_CLASSES) | (F.col("best") == F.col("top")))
    met = rooted.join(stored(centres.select("key", "other", "a")), "key").where("root != other")
    return met.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _node(text: Column) -> Column:
    """Stands for a text; all texts without a word are the same."""
    return F.xxhash64(F.when(text.rlike(r"[^\x20\x09-\x0D]"), text).otherwise(""))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every document; a class is named by its smallest doc_id."""
    classes = stored(_text_classes(docs, threshold).select("node", "class_id"))
    return docs.select("doc_id", _node(F.col("text")).alias("node")).join(classes, "node").select("doc_id", "class_id")


def _text_classes(docs: DataFrame, threshold: float) -> DataFrame:
    """node, smallest doc_id, root and class_id of every different text."""
    text = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text")).otherwise("")
    docs = docs.select("doc_id", text.alias("text")).withColumn("node", F.xxhash64("text"))
    nodes = stored(docs.groupBy("node").agg(F.min("doc_id").alias("doc_id")))
    keys = stored(band_keys(docs).distinct())
    # A text is central if it shares its buckets with many others, as the origin of many edited copies does.
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(keys.join(stored(shared), "key"))
    central = stored(members.groupBy("node").agg(F.sum("n").alias("central")))
    members = stored(members.drop("n").join(central, "node"))
    centres = stored(members.groupBy("key").agg(F.max_by("node", F.struct("central", "node")).alias("a")))
    pairs = stored(members.join(centres, "key").where("node != a").select("a", F.col("node").alias("b")).distinct())
    first = central.join(nodes, "node").select(F.col("node").alias("first"), F.col("doc_id").alias("first_id"))
    is_first = (F.col("node") == F.col("first")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = stored(docs.join(first, is_first).select("node", "text").dropDuplicates(["node"]))
    links, tested, roots = None, None, None
    rooted = members.withColumn("root", F.col("node"))
    for turn in range(1, QUICK_TURNS + 1):
        found = stored(verified(pairs, texts, threshold))
        if not found.take(1):
            break
        links = found if links is None else links.union(found)
        tested = pairs if tested is None else tested.union(pairs)
        roots = components(links)
        rooted = _in_split_buckets(members, roots)
        if turn == QUICK_TURNS or not rooted.take(1):
            break
        known = tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs = stored(_between_classes(rooted, turn).join(known, ["a", "b"], "left_anti"))
    if rooted.take(1):
        left = stored(rooted.select("node", "root").distinct())
        pairs = stored(similar_across_classes(texts.join(left.select("node"), "node"), left, threshold))
        found = stored(verified(pairs, texts, threshold))
        if found.take(1):
            roots = components(found if links is None else links.union(found))
    named = nodes.withColumn("root", F.col("node"))
    if roots is not None:
        named = nodes.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    names = stored(named.groupBy("root").agg(F.min("doc_id").alias("class_id")))
    return named.join(names, "root").select("node", "doc_id", "root", "class_id")


def one_of_each(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """One document of each class, with all its columns.

    It is the one with the smallest doc_id; documents without one come last.  Different
    texts under one doc_id are judged apart, and a repeated row stays once.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")).alias("first")
    kept = stored(_text_classes(docs, threshold).groupBy("root").agg(first).select(F.col("first.node").alias("_kept"), F.col("first.doc_id").alias("_id")))
    marked = docs.withColumn("_node", _node(F.col("text")))
    chosen = marked.join(kept, (F.col("_node") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return chosen.dropDuplicates(["doc_id", "_node"]).select(*[F.col(f"`{c}`") for c in docs.columns])
