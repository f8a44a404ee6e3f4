"""Main text of invented pages whose markup is short of what templates need to show."""

import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from jobsift.llm.html_extraction import MIN_PAGES, Page, extract_text, node_importance


def texts(spark, pages):
    rows = [(f"http://a.example/{i}", html) for i, html in enumerate(pages)]
    found = {r["url"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    return [found[url] for url, _ in rows]


def test_copies_of_a_page_keep_its_text(spark):
    page = "<body><article><h1>One story</h1><p>Told again and again.</p></article></body>"
    assert texts(spark, [page] * 8) == ["One story Told again and again."] * 8


def test_headings_that_all_pages_share_stay_with_their_text(spark):
    pages = [
        f"<body><div><h3>More</h3><ul><li>Shop</ul></div><article><h1>Dish {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Method</h2><p>Stir {i} times</p></article></body>"
        for i in range(8)
    ]
    assert texts(spark, pages) == [f"Dish {i} Ingredients {i} eggs Method Stir {i} times" for i in range(8)]


@pytest.mark.parametrize("start", ["<head><title>T</title><meta charset=utf-8>", "<title>T <b></title>", "<head><title>T</title></head><body>"])
def test_head_tags_are_optional(start):
    assert Page(f"<!doctype html><html>{start}<p>Text").text({}) == "Text"


def test_columns_may_have_any_name(spark):
    row = spark.createDataFrame([("http://a/", "<p>x", 1, 2, 3, 4, 5)], "url string, html string, site int, page_key int, nodes int, page int, row int")
    assert extract_text(row).first().asDict() == {"url": "http://a/", "site": 1, "page_key": 2, "nodes": 3, "page": 4, "row": 5, "text": "x"}


def test_importance_equals_a_plain_count(spark):
    rng = random.Random(2)
    pages = [(s, f"<body><div>{rng.choice('abc')}</div><p>{rng.random()}</p>{'<i>x</i>' * rng.randint(0, 1)}</body>") for s in (1, 2) for _ in range(12)]
    rows = [(site, xxhash.xxh64_intdigest(html) >> 1, html) for site, html in pages + pages[:5]]
    looks = defaultdict(Counter)
    for site, _, html in {*rows}:
        for path, look in Page(html).nodes():
            looks[site, path][look] += 1
    expected = {}
    for node, seen in looks.items():
        total = sum(seen.values())
        if total >= MIN_PAGES:
            entropy = -sum(n / total * math.log(n / total) for n in seen.values())
            expected[node] = (entropy / math.log(total), len(seen))
    found = {}
    for row in node_importance(spark.createDataFrame(rows, "site long, page_key long, html string")).collect():
        found |= {(row["site"], n["path"]): (n["importance"], n["looks"]) for n in row["nodes"]}
    assert found.keys() == expected.keys()
    for node, (importance, n_looks) in expected.items():
        assert found[node] == (pytest.approx(importance, abs=1e-6), n_looks)
