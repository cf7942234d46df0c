"""Language identification on held-out texts, and periodic runs against a plain search."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_id, periodic_runs

ODD = [None, "", " \t\n", "12 34 !", "\x00  "]


def made_up(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    """Invented languages with the same letters in different shares; some rows without a language."""
    rng = random.Random(3)
    kinds = {"aa": "aaaeeilnrst", "bb": "aeeiiilnrst", "cc": "aeilnnnrsst", "ру": "абвгде"}
    rows = [(i, made_up(rng, letters, rng.choice([40, 90, 400])), lang, "clash") for i in range(60) for lang, letters in kinds.items()]
    table = spark.createDataFrame([*rows, (90, None, "aa", ""), (91, "text", None, "")], "doc_id long, text string, lang string, score string")
    profiles = language_id.learn_profiles(table.where("doc_id >= 20"))
    assert sorted(profiles) == sorted(kinds)
    got = table.where("doc_id < 20").withColumn("l", language_id.language(F.col("text"), profiles)).collect()
    assert sum(r.l.lang == r.lang for r in got) >= 0.95 * len(got)
    assert all(0 <= r.l.score <= 1 for r in got)


def test_texts_without_letters_or_profiles_have_no_language(spark):
    table = spark.createDataFrame([(t,) for t in [*ODD, "A."]], "text string")
    profiles = language_id.learn_profiles(spark.createDataFrame([("a b c", "aa"), ("...", "zz")], "text string, lang string"))
    found = [r.l for r in table.select(language_id.language(F.col("text"), profiles).alias("l")).collect()]
    assert [tuple(r) for r in found[:-1]] == [("und", 0.0)] * len(ODD)
    assert found[-1].lang == "aa" and found[-1].score > 0.1
    none = language_id.learn_profiles(table.select("text", F.lit(None).cast("string").alias("lang")))
    assert none == {}
    assert {r.l.lang for r in table.select(language_id.language(F.col("text"), none).alias("l")).collect()} == {"und"}


def test_a_long_text_is_the_sum_of_its_parts(monkeypatch):
    text = made_up(random.Random(1), "abcdeé", 400)
    whole = language_id.bundles([text, None, "abc"])
    monkeypatch.setattr(language_id, "PART_CHARS", 97)
    monkeypatch.setattr(language_id, "GRAMS", 5)
    assert (language_id.bundles([text, None, "abc"]) == whole).all()


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Runs found by trying every period at every place."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - p:
            end = i
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            length = end - i + p
            shorter = (q for q in range(1, p) if p % q == 0)
            if end > i and length >= max(6, 4 * p) and not any(words[i : i + length - q] == words[i + q : i + length] for q in shorter):
                found.append((i, length, p))
            i = max(end, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng: random.Random) -> str:
    """Made-up words with stretches repeated a random number of times."""
    words: list[str] = []
    while len(words) < rng.randint(0, 500):
        stretch = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.choice([1, 1, 2, 3, 7, 12, 17, 33, 40]))
        words += (stretch * 8)[: rng.randint(1, 8 * len(stretch))]
    return "  ".join(words)


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(8)
    texts = [*[repetitive(rng) for _ in range(150)], *ODD, "é x " * 7, "a b c d " * 5000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {r.doc_id: r.r for r in table.select("doc_id", periodic_runs.repetitions(F.col("text")).alias("r")).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(table).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 20_000, 4)]
        assert [tuple(r) for r in got[i].runs] == runs
        dropped = {j for start, length, p in runs for j in range(start + p, start + length)}
        collapsed = " ".join(w for j, w in enumerate(words) if j not in dropped)
        assert got[i].collapsed == collapsed
        start, length, p = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        listed = "".join("%d,%d,%d\n" % r for r in runs)
        fingerprints = [hashlib.sha256(t.encode()).hexdigest() for t in (listed, collapsed)]
        assert tuple(report[i])[1:] == (len(runs), start, length, p, p and 1000 * length // p, *fingerprints)


@pytest.mark.parametrize("job", [periodic_runs.run_report, lambda t: t.select(language_id.language(F.col("text"), {}))])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
