"""Alerts of a stream of responses, against a loop in plain Python. All responses are made up."""

import datetime as dt
import itertools
import random

from padron.streaming import alerts

DDL = "request_id long, service string, success boolean, body string, fetched_at timestamp_ntz"


def expected_alerts(rows, run, threshold):
    found = set()
    failed = lambda r: not r[2] or r[3] not in ("{}", "[]")
    for service in {r[1] for r in rows}:
        own = sorted(r for r in rows if r[1] == service)
        at = 0
        for bad, some in itertools.groupby(own, failed):
            some = list(some)
            at += len(some)
            if bad and len(some) >= run:
                found.add(("silent", some[0][0], service, some[0][4], own[at][4] if at < len(own) else None, len(some), len(some)))
        for day in {r[4].date() for r in own}:
            some = [r for r in own if r[4].date() == day]
            bad = sum(map(failed, some))
            if bad / len(some) > threshold:
                start = dt.datetime.combine(day, dt.time())
                found.add(("errors", some[0][0], service, start, start + dt.timedelta(days=1), len(some), bad))
    return found


def test_alerts_equal_plain_python_after_a_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alerts, "BLOCK", 7)
    random.seed(5)
    rows = [(k, random.choice("aab"), random.random() < 0.6, random.choice(["{}", "[]", "{}", "<html>", None]),
             dt.datetime(2024, 3, 1) + dt.timedelta(hours=5 * k + random.randrange(30))) for k in range(1, 90)]
    args = (spark, f"{tmp_path}/landing/*", f"{tmp_path}/state", f"{tmp_path}/checkpoint", DDL)
    for part, (low, high) in enumerate([(0, 30), (30, 55), (55, 89)]):
        spark.createDataFrame(rows[low:high], DDL).coalesce(1).write.parquet(f"{tmp_path}/landing/{part}")
        found = alerts.run_source_alert_stream(*args).collect()
        assert len(found) == len({(r.kind, r.first_request) for r in found})
        assert {tuple(r) for r in found} == expected_alerts(rows[:high], 3, 0.2)
    assert sorted(alerts.run_source_alert_stream(*args).collect(), key=str) == sorted(found, key=str)
