"""Changes of the API's posting fields, on made-up responses."""

import datetime as dt
import json

from jobsift.operators.api_fields import field_changes
from jobsift.sources.api import RESPONSE_SCHEMA


def test_fields_are_compared_with_the_last_date_that_has_postings(spark):
    days = [dt.date(2026, 9, d) for d in (1, 2, 3, 4)]

    def answer(number, day, data, page=1, status=200):
        return (number, day, "DS", page, dt.datetime(2026, 9, 5, number), status, f'{{"status": "OK", "data": {data}}}')

    rows = [
        answer(1, days[0], '[{"id": "a", "pay": 5, "Id": true}, {"id": null, "pay": 5.0}, 7]'),
        answer(2, days[0], '[{"other": 1}]'),  # a retry
        answer(3, days[1], "[]"), answer(4, days[1], '[{"id": 1}]', page=2, status=500),
        answer(5, days[2], json.dumps([{"id": {"x": 1}, "pay": None, "big": 10**20}])),
        answer(6, days[3], '[{"id": [], "pay": 1e3}]'),
    ]
    found = {(r.run_date.day, r.field): tuple(r)[2:] for r in field_changes(spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()}
    assert found == {
        (1, "id"): (2, 1, ["string"], "added"), (1, "pay"): (2, 0, ["decimal", "integer"], "added"), (1, "Id"): (1, 0, ["boolean"], "added"),
        (3, "id"): (1, 0, ["object"], "retyped"), (3, "pay"): (1, 1, [], "same"), (3, "big"): (1, 0, ["integer"], "added"),
        (3, "Id"): (0, 0, [], "removed"),
        (4, "id"): (1, 0, ["array"], "retyped"), (4, "pay"): (1, 0, ["decimal"], "same"), (4, "big"): (0, 0, [], "removed"),
    }
