"""File readers for resume uploads and OCR output, and the API data source."""

import datetime as dt
import json
import os
import tempfile

from jobsift.sources import api, files, landing


def test_text_resumes_are_read_whole(spark):
    root = tempfile.mkdtemp(prefix="uploads-")
    # made-up resume text with several lines
    with open(f"{root}/r17.txt", "w") as f:
        f.write("Jane Roe\nData analyst\n\nSQL, Spark\n")
    rows = files.scan_text_resumes(spark, root).collect()
    assert [(r.resume_id, r.resume_text) for r in rows] == [("r17", "Jane Roe\nData analyst\n\nSQL, Spark\n")]


def test_uploads_keep_every_file_name(spark, tmp_path):
    from jobsift.plans.resumes import resumes_from_uploads

    # made-up uploads and recognized pages
    uploads = {
        "1/my resume #2 100%.txt": "Jane\n\ntext ", "2/_hidden.txt": "under", "3/.dot": "dot", "4/scan.pdf": " \n", "5/scan.pdf": "",
        "6/a=b&c+d é.txt": "é",
    }
    pages = {"4/10.json": "tenth", "4/9.json": "ninth", "5/1.json": " ", "7/1.json": "nobody's"}
    for name, text in uploads.items():
        (tmp_path / "up" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "up" / name).write_text(text)
    for name, text in pages.items():
        (tmp_path / "ocr" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "ocr" / name).write_text(json.dumps({"responses": [{"fullTextAnnotation": {"text": text}}]}))
    found = sorted(tuple(r) for r in resumes_from_uploads(spark, str(tmp_path / "up"), f"file:{tmp_path}/ocr").collect())
    assert found == [
        (1, "Jane\n\ntext ", "text"), (2, "under", "text"), (3, "dot", "text"), (4, "ninth", "ocr"), (5, None, None), (6, "é", "text")
    ]
    assert files.scan_uploads(spark, str(tmp_path / "none")).count() == 0


def test_ocr_files_from_folders(spark):
    root = tempfile.mkdtemp(prefix="ocr-")
    for page, text in [(2, "second"), (10, "tenth")]:
        os.makedirs(f"{root}/41", exist_ok=True)
        with open(f"{root}/41/output-{page}-to-{page}.json", "w") as f:
            json.dump({"responses": [{"fullTextAnnotation": {"text": text}}]}, f, indent=2)
    with open(f"{root}/41/3.json", "w") as f:
        json.dump({"responses": []}, f)
    rows = sorted((r.resume_id, r.page, r.text) for r in files.scan_ocr_files(spark, root).collect())
    assert rows == [(41, 2, "second"), (41, 3, None), (41, 10, "tenth")]


def stubborn_service(request, options):
    """A made-up service: it echoes the settings sent, fails once on page 2 and never answers page 3."""
    sent = [request.query, request.country, request.date_posted, request.page]
    good = api.Answer(200, json.dumps({"status": "OK", "data": [{"job_id": "|".join(map(str, sent))}] * request.page}))
    return {1: [good, good], 2: [api.Answer(429, None), good], 3: [], 4: [api.Answer(500, None)]}[request.page]


def test_each_request_carries_its_own_settings_and_is_logged(spark, tmp_path):
    from jobsift.plans.landing import fetch_search_plan

    plan = spark.createDataFrame(
        [("DS", "data scientist", "US", "month", 4, True), ("DA", "data analyst", "CA", "week", 1, True), ("Old", "old", "US", "day", 2, False),
         ("None yet", "none", "US", "day", 0, True)],
        "search_title string, query string, country string, date_posted string, num_pages int, active boolean",
    )
    days = [dt.date(2026, 9, 5), dt.date(2026, 9, 6)]
    spark.sparkContext.addPyFile(__file__)  # executors import the service from here
    log = fetch_search_plan(spark, plan, days, str(tmp_path), f"{__name__}:stubborn_service").collect()
    assert {tuple(r)[1:] for r in log} == {
        ("DS", 1, "data scientist", "US", "month", 2, "landed", 1), ("DS", 2, "data scientist", "US", "month", 2, "landed", 2),
        ("DS", 3, "data scientist", "US", "month", 0, "unanswered", 0), ("DS", 4, "data scientist", "US", "month", 1, "failed", 0),
        ("DA", 1, "data analyst", "CA", "week", 2, "landed", 1),
    }
    assert len(log) == 10 and {r.run_date for r in log} == set(days)
    landed = sorted(r.job_id for r in landing.scan_landed(spark, str(tmp_path / "postings"), days[0]).collect())
    assert landed == ["data analyst|CA|week|1", "data scientist|US|month|1"] + ["data scientist|US|month|2"] * 2


def test_recorded_answers_are_replayed(spark, tmp_path):
    day, at = dt.date(2026, 9, 5), dt.datetime(2026, 9, 5, 3)
    # made-up answers
    recorded = [(7, day, "DS", 1, at, 503, None), (9, day, "DS", 1, at, 200, '{"status": "OK", "data": []}'), (8, day, "DA", 1, at, 200, "{}")]
    spark.createDataFrame(recorded, api.RESPONSE_SCHEMA).write.partitionBy("run_date").parquet(str(tmp_path / "answers"))
    plan = spark.createDataFrame(
        [("DS", "ds", None, None, 2, True)],
        "search_title string, query string, country string, date_posted string, num_pages int, active boolean",
    )
    fetched = api.fetch_postings(spark, plan, day, "replay", replay_dir=str(tmp_path / "answers"))
    assert sorted(tuple(r) for r in fetched.collect()) == recorded[:2]
