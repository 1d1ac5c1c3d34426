"""Lexical search, spelling variants and page texts, against plain Python versions."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from fleetlake.llm import html_text, lexical_search, spelling
from tests.llm.corpus import SCHEMA, documents, row

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RUN = re.compile("[A-Za-zÀ-ÿ]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def plain_ranking(docs, items, k):
    held = {i: Counter(TERM.findall(lower(text or ""))) for i, (_, text) in enumerate(docs)}
    n_docs, n_terms = sum(1 for c in held.values() if c), sum(c.total() for c in held.values())
    df = Counter(term for c in held.values() for term in c)
    ranked = set()
    for item, text in items:
        scored = []
        for i, counts in held.items():
            norm = 50 + 50 * counts.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * norm))
                for t in set(TERM.findall(lower(text or "")))
                if counts[t]
            )
            if score > 0:
                scored.append((-score, docs[i][0] is None, docs[i][0] or 0, docs[i][0]))
        ranked |= {(item, r, key, -score) for r, (score, *_, key) in enumerate(sorted(scored, key=lambda s: s[:3])[:k], 1)}
    return ranked


@pytest.mark.parametrize("narrow", [False, True])
def test_search_equals_plain_ranking(spark, monkeypatch, narrow):
    if narrow:  # several tiles of everything, and several passes
        for name, value in {"ITEM_TILE": 3, "DOCUMENT_TILE": 16, "TERM_TILE": 5, "ITEM_CHARS": 400, "MERGE_GROUPS": 2}.items():
            monkeypatch.setattr(lexical_search, name, value)
    rows = documents()
    rows += [row(None, "winter river garden"), row(3, rows[3][1]), row(4000, "winter river garden"), row(3999, "winter river garden")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    items = [(i, r[1][:200] if r[1] else r[1], 5) for i, r in enumerate(rows[::11])] + [(90, None, 1), (91, "", 1), (92, "zzz ünknown", 1), (None, "The WINTER, river!", 1)]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string, score int"), k=7)
    assert {tuple(r) for r in found.collect()} == plain_ranking([r[:2] for r in rows], [i[:2] for i in items], 7)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame(documents(5), SCHEMA), spark.createDataFrame([(1, "winter")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def plain_variants(docs):
    counts = Counter()
    for key, text in docs:
        for run in RUN.findall(text or ""):
            word = lower(run)
            h = zlib.crc32(f"{key}:{word}".encode())
            counts[word if h % 199 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    found = {}
    for w in n:
        others = sorted((-n[o], o) for o in n if near(w, o))
        form = others[0][1] if others and -others[0][0] >= 5 * n[w] else None
        found[w] = [form, len(others)]
    result = set()
    for w, (form, n_near) in found.items():
        root = w
        while found[root][0]:
            root = found[root][0]
        result.add((w, form, root, n[w], n_near, n[form] if form else None))
    return result


@pytest.mark.parametrize("block", [spelling.BLOCK, 8])
def test_variants_equal_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rng = random.Random(2)
    stems = ["".join(rng.choice("abñeé") for _ in range(rng.randint(5, 9))) for _ in range(60)] + ["garden", "gardens", "gardenia", "xgarden", "gardne", "ÜBUNGEN", "straße×"]
    rows = []
    for i in range(300):
        words = [rng.choice(stems[: rng.randint(1, len(stems))]) for _ in range(60)]
        if rng.random() < 0.4:
            at = rng.randrange(60)
            words[at] = words[at][:3] + rng.choice("aeñ") + words[at][rng.randint(3, 4) :]
        rows.append(row(i, rng.choice([" ", "-", ", ", "€"]).join(words)))
    rows += [row(1000, None), row(1001, ""), row(1002, "garden " * 5000), row(1002, "garden " * 5000), rows[0], row(-7, "lantern " * 150 + "lanterm " * 27 + "lanterms " * 5), row(-5, "GARDEN’s GardenĀgarden")]
    found = spelling.variants(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected = plain_variants([r[:2] for r in rows])
    assert {tuple(r) for r in found.collect()} == expected
    assert any(form for _, form, *_ in expected) and any(root not in (w, form) for w, form, root, *_ in expected)


def test_variants_of_an_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).count() == 0


# Made-up pages.
ARTICLE = "<h1>The &amp; River</h1><p><b>Winter came   early<br>\nto the garden by the old stone bridge, and nobody was there to see it.<p>Yes.</p><ul><li>one</li><li>two</li></ul>"
TEXT = "The & River\n\nWinter came early to the garden by the old stone bridge, and nobody was there to see it.\n\nYes.\n\none\n\ntwo"
SURROUNDINGS = (
    '<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">Menu entry</a></li><li><a href="/b">Other</a></li></ul></nav>'
    '<div class="cookie-notice">We use cookies, and here is a rather long text that says why we do.</div><form>Search <input name="q"></form>'
)
PAGES = [
    (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t='</p>';</script></head><body>{SURROUNDINGS}<!-- x --><article>{ARTICLE}</article>"
     '<aside>Read this too</aside><section id="comments"><p>First! A long comment of a reader about gardens and rivers.</p></section><footer>&copy; me</footer></body></html>', TEXT),
    (f'<body>{SURROUNDINGS}<div id="content" class="has-sidebar">{ARTICLE}<div class="ad">Buy!</div></div><div class="siteFooter">Imprint and a few words</div>', TEXT),
    (f"<main>{ARTICLE}", TEXT),
    ("<article><header><h1>Title</h1></header>Text<script>x</script> goes <span class=ad>Buy</span>on</article>", "Title\n\nText goes on"),
    (None, ""), ("", ""), ("plain words &lt;b&gt; &am", "plain words <b> &am"), ("<nav>only a menu</nav>", ""), ("<p", ""), ("</div></p>text", "text"),
    ("<div>" * 3000 + "deep" + "</div>" * 10, "deep"), ("<article>" + "<p>long " * 20_000, "\n\n".join(["long"] * 20_000)),
]


def test_page_texts(spark):
    rows = [(i, f"http://a.org/{i}", html, "clash", 3) for i, (html, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows + rows[:1], "page_id int, url string, html string, text string, n_chars int")
    found = html_text.extract(pages).collect()
    assert len(found) == len(PAGES) + 1
    for r in found:
        assert (r.page_id, r.text) == (r.page_id, PAGES[r.page_id][1])
        assert r.n_chars == len(r.text) and r.url == f"http://a.org/{r.page_id}"
    assert html_text.extract(pages.limit(0)).count() == 0
