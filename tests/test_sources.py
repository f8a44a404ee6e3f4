"""Landing, landed-file scans, OCR pages and dated snapshots."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from jobsift.operators import resumes as rs
from jobsift.schemas import OCR_PAGE_FILE
from jobsift.sources import files, landing, snapshots
from jobsift.streaming.postings import API_RESPONSES

DAY = dt.date(2026, 9, 1)


def _response(rid, page, status, body, minute=0, title="Data Scientist"):
    return (rid, DAY, title, page, dt.datetime(2026, 9, 1, 2, minute), status, body)


def _good(items):
    return json.dumps({"status": "OK", "request_id": "r", "data": items})


def test_parse_api_responses(spark):
    # made-up API bodies, including broken ones
    responses = [
        _response(1, 1, 200, _good([{"job_id": "a", "job_min_salary": 90000, "extra": 1}, {"job_id": 7, "job_max_salary": "9"}])),
        _response(2, 1, 200, _good([{"job_id": "retry"}]), minute=5),
        _response(3, 2, 429, None),
        _response(4, 3, 200, '{"status": "OK", "data": [{"job_id": "x"'),
        _response(5, 4, 200, json.dumps({"status": "ERROR", "data": []})),
        _response(6, 5, 200, json.dumps({"status": "OK", "data": {"job_id": "z"}})),
        _response(7, 6, 200, _good([])),
        _response(8, 7, 200, _good([{"job_id": "été", "job_description": "café"}])),
    ]
    df = spark.createDataFrame(responses, API_RESPONSES)
    postings, quarantine = landing.parse_api_responses(df)
    got = {r.job_id: r for r in postings.collect()}
    assert set(got) == {"a", None, "été"}
    assert got["a"].job_min_salary == 90000.0 and got["a"].page == 1
    assert got[None].job_max_salary is None
    assert got["été"].job_description == "café"
    problems = {r.request_id: r.problem for r in quarantine.collect()}
    assert problems == {3: "http_429", 4: "invalid_json", 5: "status_not_ok", 6: "no_data_array"}


def test_land_twice_and_scan_by_date(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    postings = spark.createDataFrame(
        [("a", DAY, "Data Scientist", 1), ("b", DAY + dt.timedelta(days=1), "Data Analyst", 2)],
        "job_id string, run_date date, search_title string, page int",
    )
    for name in ["employer_name", "job_title", "job_apply_link", "job_description", "job_city", "job_state",
                 "job_country", "job_posted_at_datetime_utc"]:
        postings = postings.withColumn(name, F.lit(None).cast("string"))
    postings = postings.withColumn("job_min_salary", F.lit(None).cast("double")).withColumn(
        "job_max_salary", F.lit(None).cast("double")
    )
    landing.land_postings(postings, root)
    landing.land_postings(postings.where(F.col("run_date") == DAY), root)
    assert landing.scan_landed(spark, root).count() == 2
    one = landing.scan_landed(spark, root, DAY).collect()
    assert [(r.job_id, r.search_title, r.page) for r in one] == [("a", "Data Scientist", 1)]
    # re-landing a date whose title vanished leaves nothing of that title
    moved = postings.where(F.col("run_date") == DAY).withColumn("search_title", F.lit("Data Analyst"))
    landing.land_postings(moved, root)
    assert sorted((r.job_id, r.search_title) for r in landing.scan_landed(spark, root, DAY).collect()) == [
        ("a", "Data Analyst")
    ]
    assert landing.scan_landed(spark, root).count() == 2


def test_scan_legacy_layout(spark):
    root = tempfile.mkdtemp(prefix="legacy-")
    os.makedirs(f"{root}/2026-09-01")
    with open(f"{root}/2026-09-01/DataScientist.json", "w") as f:
        f.write(json.dumps([{"job_id": "a", "job_min_salary": 5, "unknown": 1}, {"job_id": "b"}]))
    with open(f"{root}/2026-09-01/DataAnalyst.json", "w") as f:
        f.write("[]")
    plan = spark.createDataFrame([("Data Scientist",), ("Data Analyst",)], "search_title string")
    rows = landing.scan_legacy(spark, root, plan).orderBy("job_id").collect()
    assert [(r.job_id, r.search_title, r.run_date, r.job_min_salary) for r in rows] == [
        ("a", "Data Scientist", DAY, 5.0),
        ("b", "Data Scientist", DAY, None),
    ]
    assert landing.scan_legacy(spark, root, plan, DAY).count() == 2


def test_first_ocr_page(spark):

    def text(t):
        return [{"fullTextAnnotation": {"text": t}}]

    pages = spark.createDataFrame(
        [
            (1, 10, "store://ocr/1/output-10-to-10.json", text("ten")),
            (1, 2, "store://ocr/1/output-2-to-2.json", text("two")),
            (1, 2, "store://ocr/1/output-2-to-2.json", text("two")),
            (1, None, "store://ocr/1/", None),
            (2, 1, "store://ocr/2/output-1-to-1.json", []),
            (3, 1, "store://ocr/3/output-1-to-1.json", [{"fullTextAnnotation": None}]),
        ],
        "resume_id long, page int, uri string, " + OCR_PAGE_FILE.simpleString()[len("struct<"):-1].replace(":", " ", 1),
    )
    got = {r.resume_id: (r.page, r.text) for r in rs.first_ocr_page(pages).collect()}
    assert got == {1: (2, "two"), 2: (1, None), 3: (1, None)}
    uris = {r.uri: r for r in rs.parse_ocr_uris(pages).collect()}
    assert uris["store://ocr/1/"].folder is True and uris["store://ocr/1/"].uri_page is None
    assert uris["store://ocr/1/output-10-to-10.json"].uri_page == 10
    assert uris["store://ocr/1/output-10-to-10.json"].uri_resume_id == 1


def test_load_resumes_prefers_text(spark):
    resumes = spark.createDataFrame(
        [(1, "  cv text ", "DS", None), (2, " \t", "DS", "Austin"), (3, None, None, None)],
        "resume_id long, resume_text string, search_title string, city string",
    )
    pages = spark.createDataFrame([(2, 1, "ocr text"), (3, 1, "   ")], "resume_id long, page int, text string")
    got = {r.resume_id: (r.resume_text, r.source) for r in rs.load_resumes(resumes, pages).collect()}
    assert got == {1: ("  cv text ", "text"), 2: ("ocr text", "ocr"), 3: (None, None)}


def test_snapshot_replace_and_empty_date(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    d2 = DAY + dt.timedelta(days=1)
    df = spark.createDataFrame([("a", "T1", DAY), ("b", "T2", DAY), ("c", "T1", d2)], "id string, t string, run_date date")
    schema = df.drop("run_date").schema
    assert snapshots.write_snapshot(df, root, [DAY, d2], partition_by=("t",)) == {DAY: 2, d2: 1}
    # the second write of DAY loses title T2: nothing of it may remain visible
    snapshots.write_snapshot(df.where(F.col("id") == "a"), root, [DAY], partition_by=("t",))
    back = snapshots.read_snapshot(spark, root, schema)
    assert sorted((r.id, r.run_date) for r in back.collect()) == [("a", DAY), ("c", d2)]
    snapshots.clear_staging(spark, root, schema, d2, partition_by=("t",))
    assert snapshots.read_snapshot(spark, root, schema, d2).count() == 0
    assert snapshots.read_snapshot(spark, root, schema, d2).columns == ["id", "t", "run_date"]
    # a write that never commits stays invisible
    df.withColumn("attempt", F.lit("unfinished")).write.mode("append").partitionBy("run_date", "attempt", "t").parquet(root)
    assert snapshots.read_snapshot(spark, root, schema).count() == 1


def test_empty_landing_reads_as_empty(spark):
    root = f"{tempfile.mkdtemp(prefix='empty-')}/none"
    plan = spark.createDataFrame([("Data Scientist",)], "search_title string")
    assert landing.scan_landed(spark, root).count() == 0
    assert landing.scan_legacy(spark, root, plan, DAY).columns[-2:] == ["run_date", "search_title"]
    assert landing.scan_legacy(spark, root, plan).count() == 0


def test_fetch_and_land_with_nothing_to_quarantine(spark):
    from jobsift.plans.landing import fetch_and_land

    root = f"{tempfile.mkdtemp(prefix='land-')}/landing"
    df = spark.createDataFrame([_response(1, 1, 200, _good([{"job_id": "a"}]))], API_RESPONSES)
    landed, quarantine = fetch_and_land(spark, df, root)
    assert [r.job_id for r in landed.collect()] == ["a"]
    assert quarantine.count() == 0 and "problem" in quarantine.columns


def test_file_names_are_read_as_written(spark, tmp_path):
    (tmp_path / "Jane Roe+1%.txt").write_text("made-up resume")
    row = files.scan_text_resumes(spark, str(tmp_path)).first()
    assert (row.resume_id, row.file_name) == ("Jane Roe+1%", "Jane Roe+1%.txt")
