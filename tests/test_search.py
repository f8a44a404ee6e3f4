"""Similarity search: scores, ties, filters, join strategies and the cell index."""

import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from jobsift.operators import index, search
from jobsift.plans import search as plans
from jobsift.sources import tables as tables_of
from rows import data_dir, raw

DS, DA = "Data Scientist", "Data Analyst"


@pytest.fixture(scope="module")
def fixture_tables(spark):
    postings = raw(
        spark,
        [
            {"job_id": "a"},
            {"job_id": "b"},
            {"job_id": "c"},
            {"job_id": "d"},
            {"job_id": "e"},
            {"job_id": "f", "search_title": DA},
            {"job_id": "a"},
        ],
    )
    vectors = spark.createDataFrame(
        [
            ("a", "enc-v2", [1.0, 0.0]),
            ("b", "enc-v2", [2.0, 0.0]),
            ("c", "enc-v2", [0.0, 1.0]),
            ("d", "enc-v2", [-1.0, 0.0]),
            ("e", "enc-v2", [0.0, 0.0]),
            ("f", "enc-v2", [1.0, 0.0]),
        ],
        "job_id string, model string, embedding array<float>",
    )
    resumes = spark.createDataFrame(
        [(1, DS, None), (2, DS, "Austin"), (3, DS, "Boston"), (4, None, None)],
        "resume_id long, search_title string, city string",
    )
    resume_vectors = spark.createDataFrame(
        [(1, "enc-v2", [1.0, 0.0]), (2, "enc-v2", [1.0, 0.0]), (3, "enc-v2", [1.0, 0.0]), (4, "enc-v2", [1.0, 0.0])],
        "resume_id long, model string, embedding array<float>",
    )
    pv = search.usable_vectors(vectors, "job_id", "enc-v2").withColumnRenamed("job_id", "id")
    rv = search.usable_vectors(resume_vectors, "resume_id", "enc-v2", prefix="__q")
    return search.candidate_postings(postings), pv, search.search_queries(resumes, rv)


def _top(df):
    return [(r.resume_id, r.rank, r.id, r.similarity_score) for r in df.orderBy("resume_id", "rank").collect()]


def test_top_k_ranks_ties_and_drops(spark, fixture_tables):
    cand, pv, queries = fixture_tables
    got = _top(search.top_k_per_resume(queries, cand, pv, 3))
    expected = [(1, 1, "a", 1.0), (1, 2, "b", 1.0), (1, 3, "c", 0.5)]
    expected += [(2, 1, "a", 1.0), (2, 2, "b", 1.0), (2, 3, "c", 0.5)]
    assert got == expected


def test_single_query_equals_batch(spark, fixture_tables):
    cand, pv, _ = fixture_tables
    one = search.top_k_for_query([1.0, 0.0], DS, cand, pv, 4).collect()
    assert [(r.rank, r.id, r.similarity_score) for r in one] == [(1, "a", 1.0), (2, "b", 1.0), (3, "c", 0.5), (4, "d", 0.0)]


def test_salted_join_equals_broadcast(spark, fixture_tables, monkeypatch):
    cand, pv, queries = fixture_tables
    broadcast = _top(search.top_k_per_resume(queries, cand, pv, 3))
    monkeypatch.setattr(search, "BROADCAST_QUERY_ROWS", 0)
    monkeypatch.setattr(search, "SEARCH_SALT", 3)
    assert _top(search.top_k_per_resume(queries, cand, pv, 3)) == broadcast


def test_filter_candidates_title_and_city(spark, fixture_tables):
    cand, _, _ = fixture_tables
    resumes = spark.createDataFrame(
        [(1, DS, None), (2, DS, "Boston"), (3, "data scientist ", None), (4, None, None)],
        "resume_id long, search_title string, city string",
    )
    got = search.filter_candidates(resumes, cand).groupBy("resume_id").count().collect()
    assert {r.resume_id: r["count"] for r in got} == {1: 5}


def test_high_similarity_pairs(spark, fixture_tables):
    cand, pv, queries = fixture_tables
    pairs = search.high_similarity_pairs(queries, cand.select("id", "searchTitle"), pv, 0.85).collect()
    assert sorted((r.resume_id, r.id) for r in pairs) == [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, "a"), (3, "b")]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.85])
def test_pairs_out_of_reach_are_not_scored(spark, threshold):
    # made-up vectors of odd length, some of them longer than others
    rng = random.Random(3)
    made = [[rng.gauss(0, 1) * (1 + i % 3) for _ in range(15)] for i in range(60)]
    resumes, postings = made[:20], [*made[20:], [2 * x for x in made[0]], made[1][:14]]

    def score(a, b):
        return round((1 + sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)) / 2, 6)

    expected = {(i, f"p{j}") for i, a in enumerate(resumes) for j, b in enumerate(postings) if len(a) == len(b) and score(a, b) >= threshold}
    queries = spark.createDataFrame([(i, DS, None, v, math.hypot(*v)) for i, v in enumerate(resumes)], "resume_id long, searchTitle string, city string, __qvec array<double>, __qnorm double")
    vectors = spark.createDataFrame([(f"p{j}", v, math.hypot(*v)) for j, v in enumerate(postings)], "id string, __pvec array<double>, __pnorm double")
    report = Observation()
    found = search.high_similarity_pairs(queries, vectors.select("id", F.lit(DS).alias("searchTitle")), vectors, threshold, report)
    assert {(r.resume_id, r.id) for r in found.collect()} == expected
    assert report.get["pairs"] == 20 * 42
    assert len(expected) <= report.get["scored"] < 20 * 41
    if threshold == 0.85:
        assert report.get["scored"] < 20 * 42 / 3


def test_indexed_search_with_all_cells_equals_exact(spark):
    # made-up 3-d vectors spread over two titles
    import random

    rng = random.Random(7)
    titles = [DS, DA]
    rows, vecs = [], []
    for i in range(60):
        rows.append({"job_id": f"p{i}", "search_title": titles[i % 2]})
        vecs.append((f"p{i}", "enc-v2", [rng.uniform(-1, 1) for _ in range(3)]))
    cand = search.candidate_postings(raw(spark, rows))
    pv = search.usable_vectors(
        spark.createDataFrame(vecs, "job_id string, model string, embedding array<float>"), "job_id", "enc-v2"
    ).withColumnRenamed("job_id", "id")
    resumes = spark.createDataFrame([(i, titles[i % 2], None) for i in range(10)], "resume_id long, search_title string, city string")
    rv = search.usable_vectors(
        spark.createDataFrame(
            [(i, "enc-v2", [rng.uniform(-1, 1) for _ in range(3)]) for i in range(10)],
            "resume_id long, model string, embedding array<float>",
        ),
        "resume_id",
        "enc-v2",
        prefix="__q",
    )
    queries = search.search_queries(resumes, rv)
    centroids = index.train_centroids(index.posting_points(cand, pv), cells=4, iterations=3)
    assert centroids.groupBy("searchTitle").count().collect()[0]["count"] == 4
    exact = _top(search.top_k_per_resume(queries, cand, pv, 3))
    everything = _top(index.indexed_top_k(queries, cand, pv, centroids, n_probe=4, k=3, share=1.0))
    assert everything == exact
    partial = index.indexed_top_k(queries, cand, pv, centroids, n_probe=1, k=3)
    exact_scores = {(r[0], r[2]): r[3] for r in exact}
    for r in partial.collect():
        if (r.resume_id, r.id) in exact_scores:
            assert r.similarity_score == exact_scores[(r.resume_id, r.id)]
    recall = index.recall_at(partial.select("resume_id", "id"), search.top_k_per_resume(queries, cand, pv, 3))
    assert all(0.0 <= r.recall <= 1.0 for r in recall.collect())


def test_codes_find_the_nearest_of_all_dates(spark):
    """Most true neighbours are found while a third of the pairs or less is scored."""
    tables = data_dir("sf0.1")
    inputs = plans.search_inputs(spark, tables)
    everything = tables_of.read_table(spark, tables, tables_of.RAW_POSTINGS).withColumn("run_date", F.lit(inputs.run_date))
    candidates = search.candidate_postings(everything).checkpoint()
    sides = inputs.queries.where(F.col("city").isNull()), candidates, inputs.posting_vectors
    centroids = index.train_centroids(index.posting_points(*sides[1:]))
    found = index.indexed_top_k(*sides, centroids)
    recall = index.recall_at(found, search.top_k_per_resume(*sides)).agg(F.avg("recall")).first()[0]
    share = index.close_pairs(*sides, centroids).count() / search.vector_pairs(*sides).count()
    assert recall >= 0.9 and share <= 0.33


def _plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_top_k_plan_limits_before_shuffle_and_stays_in_jvm(spark, fixture_tables):
    cand, pv, queries = fixture_tables
    plan = _plan_text(search.top_k_per_resume(queries, cand, pv, 3))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan or "broadcast" in plan.lower()
    assert "EvalPython" not in plan


def test_salted_paths_equal_broadcast_for_pairs(spark, fixture_tables, monkeypatch):
    cand, pv, queries = fixture_tables
    resumes = spark.createDataFrame(
        [(1, DS, None), (2, DS, "Austin"), (3, DA, None)], "resume_id long, search_title string, city string"
    )

    def run():
        pairs = sorted(tuple(r) for r in search.filter_candidates(resumes, cand).collect())
        close = sorted(tuple(r) for r in search.high_similarity_pairs(queries, cand.select("id", "searchTitle"), pv, 0.5).collect())
        return pairs, close

    broadcast = run()
    monkeypatch.setattr(search, "BROADCAST_QUERY_ROWS", 0)
    monkeypatch.setattr(search, "SEARCH_SALT", 4)
    assert run() == broadcast
    assert len(broadcast[0]) == 5 + 5 + 1


def test_wanted_pay_share_counts_hits_without_yearly_pay_as_not_fitting(spark):
    paid = {"job_min_salary": 90000.0, "job_max_salary": 110000.0, "job_salary_period": "YEAR"}
    hourly = {"job_id": "b", "job_min_salary": 50.0, "job_max_salary": 60.0, "job_salary_period": "HOUR"}
    postings = raw(spark, [{"job_id": "a", **paid}, hourly])
    candidates = search.candidate_postings(postings)
    resumes = spark.createDataFrame([(1,), (2,)], "resume_id long")
    hits = resumes.join(candidates)
    wishes = spark.createDataFrame(
        [(1, 100000.0, None), (2, 120000.0, 90000.0), (3, 1.0, None), (4, None, None)],
        "resume_id long, wanted_min double, wanted_max double",
    )
    yearly = search.candidate_postings(postings.where("job_salary_period = 'YEAR'"))
    got = search.wanted_pay_share(hits, yearly, wishes).orderBy("resume_id").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 1, 0.5), (2, 2, 1, 0, 0.0), (3, 0, 0, 0, None)]


def test_top_k_by_text_ignores_word_order_and_wordless_texts(spark):
    from jobsift.plans.search import word_counts

    # made-up texts
    postings = search.candidate_postings(
        raw(spark, [{"job_id": "a", "job_description": "sql spark"}, {"job_id": "b", "job_description": "!!"},
                    {"job_id": "a", "job_description": "spark sql"}])
    ).withColumn("clean_description", F.regexp_replace("description", "[^a-z ]", ""))
    resumes = spark.createDataFrame(
        [(1, DS, None, "spark sql"), (2, DS, None, ""), (3, DS, "Boston", "sql"), (4, DS, None, None)],
        "resume_id long, searchTitle string, city string, clean_text string",
    )
    got = search.top_k_by_text(resumes, postings, word_counts).orderBy("rank").collect()
    assert [(r.resume_id, r.id, r.description, r.similarity_score) for r in got] == [
        (1, "a", "spark sql", 1.0), (1, "a", "sql spark", 1.0)
    ]


def test_suggested_titles_follow_the_mean_of_distinct_postings(spark, fixture_tables):
    postings = spark.createDataFrame(
        [("a", DS), ("a", DS), ("a", DS), ("c", DS), ("c", DA), ("e", DA), ("a", "Tie"), ("c", "Tie")], "id string, searchTitle string"
    )
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("a", [1.0, 0.0]), ("c", [0.0, 1.0])], "id string, __pvec array<double>")
    profiles = search.title_profiles(postings, vectors, 2)
    assert {r.searchTitle: list(r["__pvec"]) for r in profiles.collect()} == {DS: [0.5, 0.5], DA: [0.0, 1.0], "Tie": [0.5, 0.5]}
    resumes = spark.createDataFrame([(1, None), (2, "Unknown"), (3, DS)], "resume_id long, search_title string")
    asked = spark.createDataFrame([(1, [2.0, 2.0]), (2, [0.0, 3.0])], "resume_id long, __qvec array<double>")
    found = {tuple(r) for r in search.suggest_titles(resumes, asked, profiles).collect()}
    assert found == {(1, None, DS, 1.0), (2, "Unknown", DA, 1.0)}


def test_matches_equal_in_description_rank_by_their_display_fields(spark, fixture_tables):
    _, pv, queries = fixture_tables
    same = {"job_id": "a", "job_description": "one text"}
    postings = raw(spark, [
        {**same, "employer_name": "Zeta"}, {**same, "job_title": "Analyst"}, {**same, "job_apply_link": "https://jobs.example/0"},
        {**same, "job_min_salary": 5.0}, {**same, "job_city": "Aachen"},
    ])
    hits = search.top_k_per_resume(queries.where("resume_id = 1"), search.candidate_postings(postings), pv, 5).orderBy("rank").collect()
    assert [(h.companyName[0], h.title, h.location[:2], h.salary[0], h.jobUrl[-1]) for h in hits] == [
        ("A", "Analyst", "Au", "N", "1"), ("A", "Data Scientist", "Aa", "N", "1"), ("A", "Data Scientist", "Au", "5", "1"),
        ("A", "Data Scientist", "Au", "N", "0"), ("Z", "Data Scientist", "Au", "N", "1"),
    ]


def test_wishes_are_met_before_ranking(spark, fixture_tables):
    _, pv, queries = fixture_tables
    yearly = {"job_salary_period": "YEAR", "job_min_salary": 90000.0, "job_max_salary": 110000.0}
    postings = raw(spark, [
        {"job_id": "a", "job_title": "Senior Data Scientist"}, {"job_id": "a", **yearly, "job_title": "Sr. Scientist"},
        {"job_id": "b", **yearly, "job_max_salary": None}, {"job_id": "b", **yearly, "job_salary_period": "HOUR"},
        {"job_id": "c", **yearly, "job_title": "Leading scientist, internal"}, {"job_id": "c", **yearly, "job_title": "Intern"},
        {"job_id": "d", **yearly, "job_min_salary": 200000.0, "job_max_salary": 200000.01},
    ])
    wishes = spark.createDataFrame(
        [(1, 100000.0, None, None), (2, 100000.0, 100000.0, "mid"), (4, None, None, None)],
        "resume_id long, wanted_min double, wanted_max double, wanted_level string",
    )
    found = search.top_k_within_wishes(queries.unionByName(queries.where("resume_id = 1").withColumn("resume_id", F.lit(9).cast("long"))),
                                       search.rated_postings(postings), pv, wishes)
    rows = [tuple(r) for r in found.orderBy("resume_id", "rank").collect()]
    assert rows == [
        (1, 1, "a", 1.0, "senior", 100000.0), (1, 2, "c", 0.5, "junior", 100000.0), (1, 3, "c", 0.5, "mid", 100000.0),
        (2, 1, "c", 0.5, "mid", 100000.0),
        (9, 1, "a", 1.0, "senior", None), (9, 2, "a", 1.0, "senior", 100000.0), (9, 3, "b", 1.0, "mid", None),
    ]


def test_scanned_resumes_are_explained_by_their_recognized_text(spark, tmp_path):
    from jobsift.plans.search import recommend_frame
    from rows import vocabulary_tables

    # made-up resumes: one typed, one scanned
    stop_words, lexicon = vocabulary_tables(spark)
    made = {
        "job_postings_raw": raw(spark, [{"job_id": "a", "job_description": "Spark and SQL pipelines"}]),
        "posting_vectors": spark.createDataFrame([("a", "enc-v2", [1.0] * 64)], "job_id string, model string, embedding array<float>"),
        "resume_vectors": spark.createDataFrame([(i, "enc-v2", [1.0] * 64) for i in (1, 2)], "resume_id long, model string, embedding array<float>"),
        "resumes": spark.createDataFrame([(1, "sql", DS, None), (2, None, DS, None)], "resume_id long, resume_text string, search_title string, city string"),
        "ocr_pages": spark.createDataFrame(
            [(2, 1, "store://b/2/output-1-to-1.json", [(("Built a pipeline in Spark",),)])],
            "resume_id long, page int, uri string, responses array<struct<fullTextAnnotation: struct<text: string>>>",
        ),
        "stop_words": stop_words, "lexicon": lexicon,
    }
    for name, df in made.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    points = {r.resume_id: r.matching_points for r in recommend_frame(spark, str(tmp_path)).collect()}
    assert points == {1: "- Shared keywords: sql\n- Coverage: 33% of posting terms", 2: "- Shared keywords: pipeline, spark\n- Coverage: 67% of posting terms"}


def test_indexed_search_makes_no_row_per_pair(spark, fixture_tables):
    cand, pv, queries = fixture_tables
    centroids = index.train_centroids(index.posting_points(cand, pv), cells=1, iterations=1)
    pairs = index.search_cells(queries, cand, pv, centroids, k=1)
    compared, scored = pairs.agg(F.sum("compared"), F.sum("scored")).first()
    assert compared == search.count_pairs(queries, cand, pv) == search.vector_pairs(queries, cand, pv).count()
    per_cell = queries.join(cand.select("searchTitle").distinct(), "searchTitle").count()
    assert index.scored_pairs(pairs).count() <= per_cell < scored <= compared
