"""The language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one
vector: each letter's vector is rotated by its place, and the three are multiplied.  A text
is the sum of these vectors, and a language the sum of its texts, each scaled to the
same length.  A text has the language whose profile has the highest cosine with it.

A letter's vector depends on the letter alone, so no alphabet has to be given.

A language's profile is a sum, so Spark adds it up from all training texts; only one
vector for each language reaches the driver and the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1024  # components of a vector
SEED = 7
PART_CHARS = 400_000  # characters handled together; longer texts are cut and added up
GRAMS = 4096  # vectors of letter triples held at a time
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """For each code point: itself in lower case if it is a letter, else 0."""
    lower = (chr(i).lower() for i in range(0x110000))
    return np.array([ord(c[0]) if c[0].isalpha() else 0 for c in lower], np.int32)


@lru_cache(10_000)
def letter_vector(letter: int) -> np.ndarray:
    """Random signs, the same for a letter wherever it is met; 0 stands for the space between words."""
    return np.random.default_rng([SEED, letter]).integers(0, 2, SIZE, np.int8) * 2 - 1


def parts(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letters and the texts they belong to, a bounded number at a time."""
    letters: list[np.ndarray] = []
    owner: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        text = f" {text or ''} "
        for at in range(0, len(text), PART_CHARS):
            code = np.frombuffer(text[max(0, at - 2) : at + PART_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32)
            letters.append(letter_table()[code])
            owner.append(i)
            size += len(code)
            if size >= PART_CHARS:
                yield np.concatenate(letters), np.repeat(owner, list(map(len, letters)))
                letters, owner, size = [], [], 0
    if letters:
        yield np.concatenate(letters), np.repeat(owner, list(map(len, letters)))


def bundles(texts: list[str | None]) -> np.ndarray:
    """One vector for each text: the sum of its letter triples; zeros if it has no letter."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for letters, text in parts(texts):
        kept = (letters > 0) | (np.roll(letters, 1) > 0) | (np.roll(letters, -1) > 0)  # words and the spaces beside them
        letters, text = letters[kept], text[kept]
        if len(letters) < 3:
            continue
        alphabet, code = np.unique(letters, return_inverse=True)
        k, first, n = len(alphabet), text[0], text[-1] - text[0] + 1
        triple = (code[:-2] * k + code[1:-1]) * k + code[2:]
        inside = (text[2:] == text[:-2]) & (letters[1:-1] > 0)
        keys, times = np.unique(triple[inside] * n + text[2:][inside] - first, return_counts=True)
        gram, doc = np.divmod(keys, n)
        new = np.concatenate([[0], np.cumsum(np.diff(gram) > 0)]) if len(gram) else gram
        vectors = np.stack([letter_vector(int(c)) for c in alphabet])
        bound = [np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1), vectors]
        for at in range(0, int(new[-1]) + 1 if len(new) else 0, GRAMS):
            low, high = np.searchsorted(new, [at, at + GRAMS])
            kinds = gram[low:high][np.diff(new[low:high], prepend=-1) > 0]
            grams = bound[0][kinds // (k * k)] * bound[1][kinds // k % k] * bound[2][kinds % k]
            counts = np.zeros((n, len(kinds)), np.float32)
            counts[doc[low:high], new[low:high] - at] = times[low:high]
            out[first : first + n] += counts @ grams.astype(np.float32)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """The profile of each language in a table with ``text`` and ``lang``; rows with a null in either are left out."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            vectors = unit(bundles(batch["text"].to_pylist()))
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=float)
        names = pa.array([lang for lang in sums for _ in range(SIZE)], pa.string())
        places = pa.array(np.tile(np.arange(SIZE, dtype=np.int32), len(sums)))
        yield pa.RecordBatch.from_arrays([names, places, pa.array(np.concatenate([*sums.values(), []]))], ["lang", "place", "value"])

    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    summed = known.mapInArrow(add_up, "lang string, place int, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for r in summed.collect():  # SIZE rows for each language
        profiles.setdefault(r.lang, np.zeros(SIZE))[r.place] = r.value
    return {lang: unit(v) for lang, v in sorted(profiles.items()) if v.any()}


def language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct with the language of each whole text (``lang``) and its ``score`` from 0 to 1.

    The score is the cosine with the language's profile, 0 if that is negative.  Texts
    that are null or hold no letter are ``und`` with a score of 0, and so is every text if there
    are no profiles.
    """
    names = np.array([*profiles, UNKNOWN], object)
    matrix = np.array([*profiles.values(), np.zeros(SIZE)], np.float32)

    @F.arrow_udf("lang string, score double")
    def judged(column: pa.Array) -> pa.Array:
        vectors = unit(bundles(column.to_pylist()))
        cosine = vectors @ matrix.T
        cosine[:, -1] = np.where(vectors.any(axis=1), -2, 2)  # a text without letters matches no language
        best = cosine.argmax(axis=1)
        score = np.where(best < len(profiles), cosine.max(axis=1), 0).clip(0, 1).astype(float)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    # Not to be evaluated again for each field that is read.
    return judged.asNondeterministic()(text)
