"""Retry behaviour of the HTTP source with a scripted transport and a recorded sleep; no sockets."""

import pytest
from pyspark.sql import functions as F

from meteoflow.sources.http import Reply, RequestError, TransientError, call_with_retry, fetch_with_retry


class Script:
    """Replies in order from a list; an exception class in the list is raised instead."""

    def __init__(self, steps):
        self.steps = list(steps)
        self.calls = 0

    def __call__(self, request, timeout):
        step = self.steps[self.calls]
        self.calls += 1
        if isinstance(step, type) and issubclass(step, Exception):
            raise step("scripted")
        return step


def run(steps):
    waits = []
    script = Script(steps)
    result = call_with_retry({"url": "u", "params": {}}, script, sleep=waits.append)
    return result, waits, script.calls


def test_5xx_then_ok():
    (status, attempts, body, error), waits, calls = run([Reply(500, None), Reply(200, '{"ok": 1}')])
    assert (status, attempts, body, error, waits) == (200, 2, '{"ok": 1}', None, [5])


def test_three_timeouts():
    (status, attempts, body, _), waits, calls = run([TransientError] * 3)
    assert (status, attempts, body, waits, calls) == (None, 3, None, [5, 10], 3)


@pytest.mark.parametrize("code", [400, 404, 429])
def test_client_errors_give_up_at_once(code):
    (status, attempts, body, _), waits, calls = run([Reply(code, None)])
    assert (status, attempts, body, waits, calls) == (code, 1, None, [], 1)


def test_other_request_error_is_not_retried():
    (status, attempts, body, error), waits, calls = run([RequestError])
    assert (status, attempts, calls) == (None, 1, 1) and error.startswith("request")


def test_unparseable_body_lands_no_body():
    (status, attempts, body, error), _, _ = run([Reply(200, "<html>")])
    assert (status, body) == (200, None) and "json" in error


def answer_from_row(request, timeout):
    return Reply(int(request["code"]), '{"name": "%s"}' % request["city"] if request["code"] == 200 else None)


def test_fetch_runs_on_executors(spark):
    requests = spark.createDataFrame([("A", 200), ("B", 404)], "city string, code int").withColumn("url", F.lit("u"))
    out = {r.city: (r.status, r.attempts, r.body) for r in fetch_with_retry(requests, answer_from_row, partitions=2, sleep=lambda s: None).collect()}
    assert out == {"A": (200, 1, '{"name": "A"}'), "B": (404, 1, None)}
