"""The URL automaton and the exact vector search, against plain versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import nearest
from fleetlake.llm.jobs import URL_RULES
from fleetlake.llm.url_rules import UNWANTED, WildcardAutomaton, judge

URLS = [
    None, "", "no scheme", "http://", "https://Example.COM/en/", "https://example.com", "http://a.example.com/en/x?y#z", "http://example.com/en",
    "http://www.example.com/en/1", "http://x.www.example.com/en/1", "http://notexample.com/en/1", "http://a.net/es/1", "http://a.net/fr/", "http://net/es/",
    "http://a.net/en/", "http://evil.org/x.example.com/en/", "http://free-bets.example.org/en", "ftp://a.com?q=/en/", "http://a.com#/en/", "x://b://c.com/",
    "http://é.com/ü", "http://a.net/es/" + "long/" * 5000, "http://a.com/\nline",
    "https://free-bets.example.org", "https://free-bets.example.org?ref=x", "http://a.org/free-bets",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_urls_equal_plain_rules(spark):
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    for r in judge(pages, URL_RULES).collect():
        host, path, rule, verdict = expected(URLS[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or ("block" if "free-bets" in host else "allow"))
    assert judge(pages.limit(0), URL_RULES).count() == 0


def test_automaton_equals_regular_expressions():
    rng = random.Random(4)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "ab"]) for _ in range(rng.randint(1, 9))) for _ in range(60)] + list(UNWANTED)
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    texts = ["".join(rng.choice("ab/") for _ in range(rng.randint(0, 14))) for _ in range(400)]
    found = WildcardAutomaton(globs).matches([t.encode() for t in texts])
    for j, glob in enumerate(globs):
        pattern = re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.split(r"(\*\*|\*)", glob)))
        assert [bool(pattern.fullmatch(t)) for t in texts] == found[:, j].tolist(), glob


@pytest.mark.parametrize("tree", [nearest.TREE, 6_000])
def test_top_k_equals_brute_force(spark, tree, monkeypatch):
    monkeypatch.setattr(nearest, "TREE", tree)
    monkeypatch.setattr(nearest, "PAGE", 16)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 6)) * rng.uniform(0.1, 3, size=(600, 1))
    vectors[100:250] = vectors[99]  # many equal vectors
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1050, [None] + [0.0] * 5, 1), (1100, [float("nan")] * 6, 1), (1150, [float("inf")] * 6, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    whole = np.floor(vectors * 256).astype(int)
    found = {}
    for r in nearest.top_k(table, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert sorted(found) == list(range(0, 600, 50))
    for query, ranked in found.items():
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
        assert ranked == {k + 1: (i, scores[i]) for k, i in enumerate(best)}


def test_vectors_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.top_k(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("tree", [nearest.TREE, 2_000])
def test_large_components_and_mixed_lengths(spark, tree, monkeypatch):
    monkeypatch.setattr(nearest, "TREE", tree)
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=4) for i in range(300)}
    vectors |= {300: np.array([1e8, -1e8, 1e8, 1e8]), 301: np.array([3e9, 0, 0, 1]), 302: np.array([-1e38] * 4), 303: np.zeros(4)}
    vectors |= {i: rng.normal(size=3) for i in range(400, 404)} | {500: np.zeros(0), 501: np.zeros(0)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    whole = {i: [int(x) for x in np.floor(256 * v)] for i, v in vectors.items()}
    found = {}
    for r in nearest.top_k(table, (F.col("vec_id") % 50 == 0) | (F.col("vec_id") > 300)).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    for query in [i for i in vectors if i % 50 == 0 or i > 300]:
        scores = {i: sum(a * b for a, b in zip(v, whole[query], strict=True)) for i, v in whole.items() if len(v) == len(whole[query]) and i != query}
        kept = {i: min(max(s, -(2**63)), 2**63 - 1) for i, s in scores.items()}
        best = sorted(scores, key=lambda i: (-kept[i], i))[:5]
        if sum(s > 2**63 for s in scores.values()) > 5:  # more than fit: any of them may be given
            assert {s for _, s in found[query].values()} == {2**63 - 1}
        else:
            assert found[query] == {rank: (i, kept[i]) for rank, i in enumerate(best, 1)}
