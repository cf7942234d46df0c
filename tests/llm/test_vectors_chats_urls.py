"""Vector search, tool-call linking and URL filtering on small tables with odd rows."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import tool_calls, url_filter, vector_search


@pytest.mark.parametrize("copies", [0, 200])
def test_search_equals_brute_force(spark, monkeypatch, copies):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 12)).round(3)
    vectors[rng.permutation(300)[:copies]] = vectors[0]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [1.0, None] + [0.0] * 10, ""), (902, [float("nan")] * 12, ""), (903, [float("inf")] * 12, ""), (904, [1.0], ""), (905, [2.0], ""), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, score string")
    x = table.select("vec_id", vector_search.whole_numbers(F.col("v")).alias("x"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_k(x, x.where("vec_id % 20 = 0 or vec_id = 904"), 10).collect()}
    whole = np.floor(vectors * 1024).astype(np.int64)
    expected = {(904, 1): (905, 2 * 1024 * 1024)}
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        expected |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == expected


def test_search_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, x array<long>")
    assert [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 1")).collect()] == [(1, 1, 2, 11)]
    assert vector_search.top_k(table.where("vec_id > 5"), table.where("vec_id > 5")).count() == 0


# Made-up tool calls and answers.
SCHEMAS = {"add": {"properties": {"a": {"type": "integer"}, "b": {"type": "number"}}, "required": ["a"], "additionalProperties": False}}
CALLS = [
    (1, 0, "c0", "add", '{"b": 1.5, "a": 2}', None),
    (1, 2, "c1", "add", '{"a": "2", "x": {"z": 1, "y": [true, null]}}', "c0"),
    (1, 4, "c2", "add", "{broken", "c1"),
    (1, 4, "c2", "add", "{broken", "c1"),
    (1, 6, "c3", "fly", "{}", "c9"),
    (2, 0, "p", "add", "{}", "q"),
    (2, 1, "q", "add", None, "p"),
    (None, 1, "n", "add", "{}", None),
]
RESULTS = [(1, 1, "c0", "3.5"), (1, 3, "c1", None), (1, 9, "lost", 'say "hi"')]


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame(CALLS, "conv_id long, turn int, call_id string, tool string, arguments string, after string")
    results = spark.createDataFrame(RESULTS, "conv_id long, turn int, call_id string, content string")
    rows = tool_calls.link_tool_calls(calls, results, SCHEMAS).collect()
    got = {r.call_id: r for r in rows}
    assert len(rows) == len(got) == 7
    assert {c: r.level for c, r in got.items()} == {"c0": 0, "c1": 1, "c2": 2, "c3": 0, "p": None, "q": None, "lost": None}
    assert {c: r.status for c, r in got.items() if r.status != "unanswered"} == {"c0": "answered", "c1": "answered", "lost": "orphan"}
    assert got["c0"].errors == [] and got["lost"].errors is None
    assert got["c1"].errors == ["a: not integer", "x: not expected"]
    assert got["c2"].errors == got["q"].errors == ["arguments are no JSON object"]
    assert got["c3"].errors == ["unknown tool"] and got["p"].errors == ["a: missing"]
    assert got["c0"].json == '{"call":{"arguments":{"a":2,"b":1.5},"id":"c0","name":"add"},"result":{"content":"3.5","tool_call_id":"c0"}}'
    for r in rows:
        parsed = json.loads(r.json)
        assert json.dumps(parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False) == r.json


def test_long_chains_are_ordered(spark):
    chain = [(1, f"c{i}", f"c{i - 1}" if i else None) for i in range(150)]
    levels = tool_calls.call_levels(spark.createDataFrame(chain, "conv_id long, call_id string, after string"))
    assert {r.call_id: r.level for r in levels.collect()} == {f"c{i}": i for i in range(150)}


URLS = {
    "https://A.Example.ORG/es/1?x=1": ("a.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "x://shop.com/fr/a://b.org/": ("shop.com", "/fr/a://b.org/", "com/fr/", "allow"),
    "http://notcom/fr/": ("notcom", "/fr/", None, None),
    "http://shop.com/de/9": ("shop.com", "/de/9", "com/de/", "block"),
    "no host": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_decide_urls(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    for i, (host, path, rule, verdict) in enumerate(URLS.values()):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.where("page_id < 0")).count() == 0


def test_trees_find_blocked_urls_in_held_out_rows(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        bad = bool(i % 2)
        digits = "".join(map(str, rng.integers(0, 10, 12 if bad else 2)))
        rows.append((f"http://h{i % 40}.net/p/{digits}{'?a=1&b=2' if bad else ''}", "block" if bad else "allow"))
    url = F.col("url")
    table = spark.createDataFrame(rows, "url string, verdict string").select("url", url_filter.host_of(url).alias("host"), url_filter.path_of(url).alias("path"), "verdict")
    in_training = F.pmod(F.xxhash64("url"), F.lit(4)) != 0
    model = url_filter.train(table.where(in_training))
    judged = model.judge(table.where(~in_training)).collect()
    assert np.mean([r.guess == r.verdict for r in judged]) > 0.95
