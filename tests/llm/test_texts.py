"""Text operators against brute force, on small tables with odd rows."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillroll.llm import language_model, mixing, near_duplicates, packing, quality_rules, sharding, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size string, _key string"


def made_up(n: int, seed: int = 5) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(f"w{i}" for i in rng.zipf(1.3, rng.integers(20, 90)) % 3000) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents: copies, near copies, null, empty and very long texts, repeated rows, clashing column names."""
    texts = made_up(60)
    edited = texts[7].split()
    edited[3] = "changed"
    texts += [texts[0], texts[0], " ".join(edited), None, "", " \t\n", "one", "x " * 30_000, "é ñ — \u00a0a\u2003b", texts[1] + " end"]
    rows = [(i, t, "en", ("a", "b", None)[i % 3], "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def multiset_similarity(a: str, b: str) -> float:
    def runs(text):
        w = text.split()
        return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    x, y = runs(a), runs(b)
    return (x & y).total() / max(1, (x | y).total())


def test_near_duplicates_are_the_linked_texts(docs):
    rows = dict(texts_of(docs))
    parent = {i: i for i in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in rows:
        for b in rows:
            if a < b and (rows[a] == rows[b] or multiset_similarity(rows[a], rows[b]) >= 0.8):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == {i: root(i) for i in rows}
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root(i) for i in rows})


def test_different_texts_stay_whatever_their_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, long), (None, long + " more"), (None, "other"), (None, "other"), (1, "a b"), (1, "c d"), (1, "c d"), (2, "a b"), (3, None), (None, " ")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, node string")
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert len([text for i, text in got if text and text.startswith("w0")]) == 1
    assert sorted((i or 0, text or "") for i, text in got if not (text or "").startswith("w0")) == [(0, "other"), (1, "a b"), (1, "c d"), (3, "")]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    runs = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.integers(0, 9, 400), rng.integers(0, 9, 400)
    both = np.concatenate([np.repeat(runs, a), np.repeat(runs, b)])
    signed = near_duplicates.signatures(both, np.repeat([0, 1], [a.sum(), b.sum()]), 2, 2000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signed[0] == signed[1]).mean() - expected) < 0.05


def test_many_edited_copies_meet_in_their_origin(spark):
    origin = made_up(1, seed=9)[0].split() * 2
    texts = [" ".join(origin)]
    for i in range(40):
        copy = origin.copy()
        copy[(3 * i) % len(copy)] = f"edit{i}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(rows).collect()} == {1}


def test_copies_are_found_in_a_crowded_bucket(spark, monkeypatch):
    """Pairs of near copies on one template, all in one bucket."""
    monkeypatch.setattr(near_duplicates, "band_keys", lambda docs: docs.select("node", F.lit(1).cast("long").alias("key")))
    template = [f"t{i}" for i in range(170)]
    rows = []
    for i in range(15):
        own = [f"own{i}x{j}" for j in range(26)]
        rows += [(2 * i, " ".join(template + own)), (2 * i + 1, " ".join(template + own + ["end"]))]
    assert 0.7 < multiset_similarity(rows[0][1], rows[2][1]) < 0.8 < multiset_similarity(rows[0][1], rows[1][1])
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table).collect()}
    assert got == {i: i - i % 2 for i in range(30)}


def test_toxicity_learns_and_sees_through_disguise(spark):
    texts = made_up(300)
    rows = [(i, t + (" zorgfool" if i % 3 == 0 else " kind"), int(i % 3 == 0)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(table, table.where("doc_id < 200"))
    score = toxicity.toxicity(F.col("text"), lexicon)
    held_out = table.where("doc_id >= 200").select("toxic", score.alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == r.toxic for r in held_out]) > 0.95
    # Made-up disguises: a Cyrillic letter, digits for letters, upper case.
    odd = [("w1 w2 ZORGFOOL",), ("w1 w2 z0rgf00l",), ("w1 w2 zоrgfool",), (None,), ("",)]
    scores = [r.s for r in spark.createDataFrame(odd, "text string").select(score.alias("s")).collect()]
    assert min(scores[:3]) >= 0.5 > max(scores[3:])


def test_quality_measures_match_a_plain_count(docs):
    ledger = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    for doc, text in texts_of(docs):
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        r = ledger[doc]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        failed_base = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        assert bool(r.failed_rules & quality_rules.policy_mask("base")) == failed_base
    costs = {r.rule: r for r in quality_rules.ablation(quality_rules.rule_ledger(docs)).collect()}
    assert costs["too_few_words"].failing >= costs["too_few_words"].rejected_only_by_it > 0


def test_language_model_counts_exactly_and_beats_word_counts(docs, spark):
    training = docs.where("doc_id % 4 != 0")
    got = language_model.score_texts(docs.select("doc_id", "text", "size"), training).collect()
    tokens = lambda text: [*text.encode().lower().split(), b"\n"]
    counts = Counter(w for _, t in texts_of(training) for w in tokens(t))
    total, different = counts.total(), len(counts)
    assert len(got) == docs.count()
    rows = dict(texts_of(docs))
    for r in got:
        words = tokens(rows[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens, r.size) == (len(words), sum(w in counts for w in words), total, "clash")
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + different + 1)) for w in words))
    assert all(r.score < 0 for r in got)


def test_language_model_joins_rare_words(docs, monkeypatch):
    table = docs.select("doc_id", "text").distinct()
    whole = {r.doc_id: r for r in language_model.score_texts(table, table).collect()}
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    for r in language_model.score_texts(table, table).collect():
        assert r.n_known == whole[r.doc_id].n_known == r.n_tokens
        assert r.base_score == pytest.approx(whole[r.doc_id].base_score)


def test_place_probabilities_add_up():
    rng = np.random.default_rng(1)
    weights = language_model.Weights.zero(language_model.prior_of(rng.integers(0, 9, language_model.PLACES).astype(float)))
    weights.table[:] = rng.normal(size=weights.table.shape)
    every = np.arange(language_model.PLACES)
    features = np.tile(language_model.contexts(np.array([5, 6, 7, 8]), np.array([0]))[3], (len(every), 1))
    assert (10 ** weights.log_probability(features, every)).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_tells_words_of_equal_ending_and_frequency_apart(spark):
    """Made-up sentences: "redxx" always comes before "oneyy", "bluexx" before "twoyy"."""
    rows = [(i, " ".join(["redxx oneyy", "bluexx twoyy"][(i + j) % 2] for j in range(20))) for i in range(200)]
    swapped = [(900, "redxx twoyy bluexx oneyy " * 10), (901, "redxx oneyy bluexx twoyy " * 10)]
    training = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(swapped, training.schema), training).collect()}
    assert got[900].base_score == pytest.approx(got[901].base_score)
    assert got[901].score > got[900].score + 5


def test_language_model_learns_contexts_from_every_text(spark):
    """Made-up sentences: a word pair that only one of 5,000 texts holds is likelier in its order."""
    rare = spark.range(5000).orderBy(F.xxhash64(F.col("id").cast("string")).desc()).first().id
    table = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") == rare, F.repeat(F.lit("kilo lima mike "), 40)).otherwise("a b").alias("text"))
    asked = spark.createDataFrame([(1, "kilo lima mike " * 5), (2, "mike lima kilo " * 5)], "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(asked, table).collect()}
    assert got[1] > got[2] + 1


def test_shards_have_equal_bytes_and_gapless_slots(docs):
    rows = sharding.shard_by_bytes(docs.where("length(text) < 1000 or text is null"), 3).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_hits_its_targets_and_repeats(docs):
    table = docs.where("length(text) < 1000 or text is null")
    mixed = lambda: sorted((r.doc_id, r.source or "", r["size"], r.target, sum(t.words for t in r.taken)) for r in mixing.mix(table, block_words=8).collect())
    first = mixed()
    assert first == mixed()
    target, taken = {}, Counter()
    for _, source, size, goal, words in first:
        assert words <= 2 * size
        target[source] = goal
        taken[source] += words
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 16 for s in target)


def test_mixed_documents_hold_the_words_taken(docs):
    table = docs.where("length(text) < 1000 or text is null").drop("size")
    taken = sum(sum(t.words for t in r.taken) for r in mixing.mix(table).collect())
    out = mixing.mixed_documents(table)
    assert out.columns == table.columns
    assert sum(len(r.text.split()) for r in out.collect()) == pytest.approx(taken, abs=5)


def test_words_share_what_is_stored_of_their_letters_and_signs():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up words; accents, digits, contractions and bars are split in different ways.
    texts = ["harbour*** éclair&&& harbour,$$$ l'été x2 don't", "a|b || éclair ... <b> İx, ñandú?!", "", None]
    for text, ids in zip(texts, encoder.ids(pa.array(texts))):
        assert list(ids) == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert {"harbour", "éclair", "***", ",$$$"} <= encoder.known.keys()


def test_packing_is_whole_gapless_and_tight(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.token_pieces(docs, path)).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id][r.piece] = r
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc, text in texts_of(docs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        cut = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        assert [by_doc[doc][i].ids_crc32 for i in range(len(cut))] == [zlib.crc32(c.tobytes()) for c in cut]
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    total = sum(r.length for r in packed)
    assert len(by_sequence) <= -(-total // 4096) + 1


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for out in (
        near_duplicates.near_duplicate_classes(none),
        quality_rules.rule_ledger(none),
        language_model.score_texts(none.select("doc_id", "text"), none),
        sharding.shard_by_bytes(none, 4),
        mixing.mix(none),
        packing.pack(packing.token_pieces(none, path)),
    ):
        assert out.count() == 0
