"""Best-fit packing of documents into sequences of equal length.

Documents become token ids plus an end mark; only those longer than a sequence
are cut.  Packing works in synchronous rounds from long to short: all pieces of a
length take the smallest gaps that hold them, conflicts are settled by rank, the
gaps shrink, and the next length follows.

Pieces of one length are interchangeable, and so are gaps.  So the rounds need only
the number of pieces per length, at most one number per possible length, and yield
runs "pieces of this length, ranks r to s, go to these sequences".  The pieces
themselves find their run by rank, in parallel.

A null text is empty and is packed as its end mark.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.running_totals import cell_totals, hashed_key, with_cells, with_running_total
from tillroll.sources.tables import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
CACHED_WORDS = 500_000
PART_BYTES = 8_000_000  # texts whose new words are encoded together
BAR = "|"  # parts words that are encoded together; it is a token of its own
# Texts with these are encoded whole: separators that the tokenizer doesn't take for white space, and its own marks.
ODD_SIGNS = r"[\x1c-\x1f]|<\|"
LETTERS, SIGNS = r"[a-zÀ-ÖØ-öø-ÿ]+", r"[!-/:-@\[-`{-~]+"
LETTERS_AND_SIGNS, LETTERS_OR_SIGNS = re.compile(f"({LETTERS})({SIGNS})"), re.compile(f"{LETTERS}|{SIGNS}")

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Token ids of texts, word by word.

    The tokenizer drops white space and never joins words across it, so a text's
    ids are those of its words in a row.  Most words are frequent; their ids are
    kept as bytes (little-endian, 32 bits).  When the store is full, words that were not
    used since it was last full are dropped.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = False
        self.known: dict[str, bytes] = {"": b""}
        self.earlier: dict[str, bytes] = {}
        (self.bar,) = self.encode(BAR)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)  # tokens that end a word
        if suffix:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def encode_words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        simple = [w for w in words if LETTERS_OR_SIGNS.fullmatch(w)]
        ids = self.encode(" ".join(simple))
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(simple):
            yield from zip(simple, _cut(ids, np.append(0, ends[:-1]), ends))
            words = words.difference(simple)
        yield from ((w, self.encode(w).tobytes()) for w in words if BAR in w)
        # The tokenizer splits these further, so they are told apart by a bar.
        mixed = [w for w in words if BAR not in w]
        ids = self.encode(f" {BAR} ".join([*mixed, ""]))
        ends = np.flatnonzero(ids == self.bar)
        yield from zip(mixed, _cut(ids, np.append(0, ends[:-1] + 1), ends))

    def learn(self, words: list[str]) -> None:
        """Store the ids of all these words."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.earlier = {"": b""}, self.known
        # The tokenizer splits letters from other signs, so "word," is "word" and ",";
        # that leaves far fewer different words.
        new = self.unknown(words)
        parts = {w: m.groups() for w in new if (m := LETTERS_AND_SIGNS.fullmatch(w))}
        missing = self.unknown({w for w in new if w not in parts}.union(chain.from_iterable(parts.values())))
        self.known.update(self.encode_words(missing))
        self.known.update((w, self.known[letters] + self.known[signs]) for w, (letters, signs) in parts.items())

    def unknown(self, words: Iterable[str]) -> set[str]:
        """Those of the words that are not stored; ones stored earlier are kept for longer."""
        new = {w for w in words if w not in self.known}
        self.known.update((w, self.earlier[w]) for w in new if w in self.earlier)
        return {w for w in new if w not in self.earlier}

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        odd = pc.fill_null(pc.match_substring_regex(texts, ODD_SIGNS), False)
        words = pc.utf8_split_whitespace(pc.ascii_lower(pc.if_else(odd, "", pc.fill_null(texts, ""))))
        kinds = words.values.dictionary_encode()
        different = kinds.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(different)
        # One value per word in the text; their bytes lie in a row and are the ids.
        spelled = pa.array([self.known[w] for w in different], pa.large_binary()).take(kinds.indices)
        _, ends, data = spelled.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()] // 4
        ids = np.frombuffer(data or b"", "<u4")[: ends[-1]]
        found = np.split(ids, ends[1:-1]) if len(texts) else []
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            found[i] = self.encode(texts[i].as_py())
        return found


def _cut(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
    data = ids.tobytes()
    return (data[begin:end] for begin, end in zip((4 * begins).tolist(), (4 * ends).tolist()))


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about PART_BYTES, so that long texts don't fill a task's memory."""
    rows = max(1, PART_BYTES * batch.num_rows // max(batch.nbytes, 1))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each document's pieces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads only slow its neighbours
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        end = np.array([END_ID], "<u4")
        for batch in (part for whole in batches for part in in_parts(whole)):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder.ids(batch["text"])):
                ids = np.append(ids, end)
                for piece, at in enumerate(range(0, len(ids), length)):
                    part = ids[at : at + length]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            types = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    A run (length, rank, n, sequence, each, offset) puts the n pieces from that
    rank on into consecutive sequences, ``each`` per sequence, from ``offset`` on.
    """
    runs = []
    gaps: list[int] = []  # sizes of open gaps, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap -> (first sequence, number of sequences)
    used = 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in open_runs:
                insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first, n = capacity, used, -(-left // (capacity // length))
                used += n
            each = gap // length
            full = min(n, left // each)
            if full:
                runs.append((length, rank, full * each, first, each, capacity - gap))
                leave(gap - each * length, first, full)
                rank, left, first, n = rank + full * each, left - full * each, first + full, n - full
            if left and n:  # fewer than fit into the next sequence
                runs.append((length, rank, left, first, left, capacity - gap))
                leave(gap - left * length, first, 1)
                first, n, left = first + 1, n - 1, 0
            leave(gap, first, n)
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``."""
    pieces = stored(pieces.withColumn("_key", hashed_key(*[c for c in pieces.columns if c != "length"])))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    schema = "length long, _rank long, _n long, _sequence long, _each long, _offset long"
    # Runs are bounded by the square of the capacity, whatever the number of documents.
    runs = F.broadcast(pieces.sparkSession.createDataFrame(best_fit(counts, capacity), schema))
    celled, one = with_cells(pieces, sum(counts.values())), F.lit(1)
    ranked = with_running_total(celled, cell_totals(celled, "length", one), "length", one, "_at", "doc_id", "piece")
    nth = F.col("_at") - F.col("_rank")
    within = (ranked["length"] == runs["length"]) & (ranked["_at"] >= runs["_rank"]) & (ranked["_at"] < runs["_rank"] + runs["_n"])
    return ranked.join(runs, within).select(
        *[ranked[c] for c in pieces.columns if c != "_key"],
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * ranked["length"]).alias("offset"),
    )
