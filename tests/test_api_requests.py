"""Gateway log lines to one row per request. All requests, ids and addresses here are made up for the test."""

import datetime as dt

from cairn.plans.network import api_requests

ID = "0a1b2c3d-0000-4000-8000-00000000000"


def test_lines_of_a_request_make_one_row_and_a_second_attempt_wins(spark):
    at = dt.datetime(2024, 5, 1, 12)
    lines = [
        (at, f"({ID}1) HTTP Method: GET, Resource Path: /ferry/api/v1/plugins"),
        (at, f"({ID}1) Method request headers: {{Accept=*/*, User-Agent=Ferry/2.3.1, X-Ferry-Command=ferry add, X-Project-ID=p1}}"),
        (at, f"({ID}1) Received response. Status: 504, Integration latency: 900 ms"),
        (at + dt.timedelta(seconds=2), f"({ID}1) Received response. Status: 200, Integration latency: 35 ms"),
        (at, f'{{"requestId": "{ID}1", "ip": "192.0.2.1"}}'),
        (at, f'{{"requestId": "{ID}2", "ip": null}}'),
        (at, "no request id here"),
    ]
    rows = {r["request_id"][-1]: r for r in api_requests(spark.createDataFrame(lines, "created_at timestamp_ntz, message string")).collect()}
    assert set(rows) == {"1", "2"}
    r = rows["1"]
    assert (r["status"], r["latency_ms"], r["api_version"], r["tool_version"]) == (200, 35, "1", "2.3.1")
    assert (r["command"], r["project_id"], r["requested_at"]) == ("ferry add", "p1", at)
    assert r["ip_hash"] and rows["2"]["status"] is None
