"""Source divergence, lexical search and license detection against plain versions, on small invented rows."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from jobsift.llm import lexical_search, license_scan, source_divergence

ODD_TEXTS = [None, "", "  \n", "É é ünd 中文", "a\x00b c_d x1y2", "long" * 3000, "Word word WORD wörd"]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def rows_of_sql(sql, **tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, pa.Table.from_pylist([r.asDict() for r in df.collect()], pa.schema([(f.name, KINDS[f.dataType.typeName()]) for f in df.schema])))
    return sorted(con.execute(sql).fetchall(), key=str)


KINDS = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string()}


def babble(rng, n_words, vocabulary=60):
    """Made-up words, some far more frequent than others."""
    return " ".join(f"w{'abcdefghij'[int(rng.random() ** 3 * vocabulary) % 10]}{chr(97 + int(rng.random() ** 3 * vocabulary) // 10)}" for _ in range(n_words))


@pytest.fixture(scope="module")
def spoken(spark):
    """More sources than one tile holds, one without terms, odd texts and repeated rows."""
    rng = random.Random(3)
    rows = [(i, babble(rng, rng.randint(0, 60)), rng.choice(["en", "en", "de"]), f"s{rng.randint(0, 40):02d}") for i in range(600)]
    rows += [(1000 + i, text, (None, "en")[i % 2], None) for i, text in enumerate(ODD_TEXTS)] + [(2000, "", "en", "silent"), (2001, "", "xx", "alone")] + rows[:9]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_divergence_equals_the_sum_over_all_terms(spoken, monkeypatch):
    monkeypatch.setattr(source_divergence, "TILE_TERMS", 16)
    found = rows_of(source_divergence.compare_sources(spoken))
    assert found == rows_of_sql(source_divergence.SOURCE_DIVERGENCE_SQL, documents=spoken)
    assert {r[2] for r in found} == {"pair", "term"}


def test_joint_walk_visits_every_used_pair_of_cells():
    rng = np.random.default_rng(1)
    for shape in ((1, 1), (3, 5), (8, 8), (5, 1), (4, 0)):
        a, b = rng.random(shape) < 0.2, rng.random(shape) < 0.2
        expected = {(i, j, c) for i in range(shape[0]) for j in range(shape[0]) for c in range(shape[1]) if a[i, c] or b[j, c]}
        visited = list(zip(*source_divergence.joint_leaves(a, b)))
        assert len(visited) == len(expected) and set(visited) == expected


def test_ranked_search_equals_full_scores(spark, spoken):
    rng = random.Random(4)
    asked = [(i, babble(rng, rng.randint(1, 12))) for i in range(12)] + [(20, None), (21, "zzz"), (22, "word É"), (22, "word É")]
    queries = spark.createDataFrame(asked, "item_id long, text string")
    docs = spoken.dropDuplicates(["doc_id"])
    assert rows_of(lexical_search.search(docs, queries)) == rows_of_sql(lexical_search.RANKED_SEARCH_SQL, documents=docs, benchmark=queries)


def test_search_takes_queries_in_blocks_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "b"), (3, "c d e")], "doc_id long, text string")
    queries = spark.createDataFrame([(i, word) for i, word in enumerate("abcde")], "item_id long, text string")
    found = rows_of(lexical_search.search(docs, queries, k=3).select("item_id", "rank", "doc_id"))
    expected = [(0, 1, 1), (0, 2, 1), (0, 3, None), (1, 1, 2), (1, 2, 1), (1, 3, 1), (2, 1, 3), (3, 1, 3), (4, 1, 3)]
    assert found == sorted(expected, key=str)


def test_bounds_settle_on_exact_scores_in_small_steps(monkeypatch):
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 1)
    rng = np.random.default_rng(2)
    for size, k in ((300, 10), (8, 20)):
        counts = rng.poisson(rng.random(12) * 1.5, (size, 12))
        table = pa.table({
            "doc_id": list(range(size)), "length": [100] * size,
            "terms": [np.flatnonzero(row) for row in counts], "times": [row[row > 0] for row in counts],
        })
        weights = rng.integers(0, 3000, 12)
        scores = (weights * (1_000_000_000 * counts // (1000 * counts + 2000)))[:, [1, 4, 5, 9]].sum(axis=1)
        best = [i for i in np.argsort(-scores, kind="stable")[:k] if scores[i]]
        found, score = lexical_search.Segment(table, weights).best(np.array([1, 4, 5, 9]), k, 0)
        assert (found.tolist(), score.tolist()) == (best, scores[best].tolist())
        above = [i for i in best if scores[i] >= scores[best[3]]]
        assert lexical_search.Segment(table, weights).best(np.array([1, 4, 5, 9]), k, int(scores[best[3]]))[0].tolist() == above


# Notices below are made up from common license wording for these tests.
NOTICES = [
    "Intro words. Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.", "All rights\nreserved, all rights reserved.",
    "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "accby bycc by licences", "CC BY CC BY cc-by-sa 4.0 General Public Licenses",
    "Nothing here about terms.", "Kall rights reserved   all rights reserved\x00", "reserved all rights general public  license " * 300,
]


def test_phrases_are_counted_as_by_hand(spark, documents, table_folder):
    texts = ODD_TEXTS + NOTICES
    folder = table_folder("documents", documents(*enumerate(texts)))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    for row in license_scan.license_table(spark, folder).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row["doc_id"]] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = sorted({label for _, label in places})
        assert tuple(row)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels))
        assert set(labels) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_surer_signs_cover_weaker_ones(spark, documents):
    texts = {
        "Released under the MIT License.": {"mit", "named-license"},
        "Apache License, Version 2.0": {"apache-2.0"},
        "under CC BY-NC 4.0": {"cc-by-nc-4.0", "cc-by"},
        "GNU Lesser General Public License v2.1 or later": {"lgpl-2.1-or-later", "gpl"},
        "SPDX-License-Identifier: GPL-3.0-only": {"gpl-3.0-only"},
        "Apache License. Apache License 2.0": {"apache", "apache-2.0"},
        "http://creativecommons.org/licenses/by-sa/3.0/": {"cc-by-sa-3.0"},
        "gentle gplay of permissions": set(),
    }
    labels = {i: set() for i in range(len(texts))}
    rows, found = license_scan.scan(documents(*enumerate(texts)))
    for row in found.join(rows, "row").select("doc.doc_id", "rule").collect():
        labels[row["doc_id"]].add(license_scan.RULES[row["rule"]].label)
    assert list(labels.values()) == list(texts.values())


def test_keywords_are_part_of_every_match():
    for rule in license_scan.RULES:
        plain = rule.pattern
        while "(" in plain:  # the shortest match: optional parts left out, first choices taken
            plain = re.sub(r"\(([^()]*)\)(\?|\{[^}]*\})?", lambda m: "" if m[2] == "?" else m[1].split("|")[0], plain)
        plain = re.sub(r".\?|\.\{0,\d+\}", "", re.sub(r"\.\{1,\d+\}", "x", re.sub(r"\[(.)[^]]*\]", r"\1", plain))).replace("\\S+", "x").replace("\\", "")
        assert re.fullmatch(rule.pattern, plain), (rule, plain)
        assert rule.keyword in plain and rule.stem in plain and len(rule.keyword) > 2
    assert len(license_scan.RULES) > 300


def test_empty_tables(spark, documents, table_folder):
    folder = table_folder("documents", documents((1, "x")).where("false"))
    table_folder("benchmark", spark.createDataFrame([(1, "x")], "item_id long, text string"))
    for job in (source_divergence.divergence_table, lexical_search.benchmark_table, license_scan.license_table):
        assert job(spark, folder).count() == 0
