"""HTTP JSON source: call a service for every row of a request table.

``fetch_with_retry`` runs on the executors through ``mapInPandas``; the partition
count of the request table caps the concurrency against the service. Failures are
landed as rows (status, attempts, error), never raised, so one bad city never fails a
task. Land the result once (write it) and read from there: every action on a lazy
plan would call the service again.
"""

from __future__ import annotations

import http.client
import json
import time
from datetime import datetime, timezone
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.vocab import BACKOFF_S, MAX_ATTEMPTS, REQUEST_TIMEOUT_S


@dataclass
class Reply:
    status: int
    body: str | None


class TransientError(Exception):
    """A timeout or connection error: worth another attempt."""


class RequestError(Exception):
    """Any other failure of the request itself: not retried."""


Transport = Callable[[dict, float], Reply]


def urllib_transport(request: dict, timeout: float) -> Reply:
    """GET request['url'] with request['params'] as the query string."""
    query = urllib.parse.urlencode(request.get("params") or {})
    url = request["url"] + ("?" + query if query else "")
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return Reply(resp.status, resp.read().decode("utf-8"))
    except urllib.error.HTTPError as err:
        return Reply(err.code, None)
    except (urllib.error.URLError, http.client.HTTPException, TimeoutError, ConnectionError, OSError) as err:
        raise TransientError(str(err)) from err
    except ValueError as err:
        raise RequestError(str(err)) from err


FETCH_FIELDS = [
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def call_with_retry(
    request: dict,
    transport: Transport,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    timeout: float = REQUEST_TIMEOUT_S,
    backoff: float = BACKOFF_S,
    retry_statuses: Iterable[int] = range(500, 600),
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int | None, int, str | None, str | None]:
    """One request with retries: (status, attempts, body, error).

    5xx replies, timeouts and connection errors are retried after backoff * attempt
    seconds; any 4xx or other request error gives up at once. Only a 200 reply with
    a body that parses as JSON lands a body.
    """
    retry = set(retry_statuses)
    status: int | None = None
    error: str | None = None
    for attempt in range(1, max_attempts + 1):
        try:
            reply = transport(request, timeout)
        except TransientError as err:
            status, error = None, f"transient: {err}"
        except RequestError as err:
            return None, attempt, None, f"request: {err}"
        else:
            status = reply.status
            if status == 200:
                try:
                    json.loads(reply.body or "")
                except ValueError as err:
                    return status, attempt, None, f"invalid json: {err}"
                return status, attempt, reply.body, None
            error = f"http {status}"
            if status not in retry:
                return status, attempt, None, error
        if attempt < max_attempts:
            sleep(backoff * attempt)
    return status, max_attempts, None, error


def fetch_with_retry(
    requests: DataFrame,
    transport: Transport = urllib_transport,
    *,
    partitions: int | None = None,
    **retry_options,
) -> DataFrame:
    """Call the service once per request row (columns ``url`` and ``params`` at least).

    Returns every request column plus requested_at TIMESTAMP (first attempt),
    status INT, attempts INT, body STRING and error STRING. ``partitions`` bounds
    the number of concurrent callers, by default one for each core of the cluster.
    """
    schema = T.StructType(requests.schema.fields + FETCH_FIELDS)
    columns = requests.columns

    def call_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            started, results = [], []
            for row in pdf.to_dict("records"):
                started.append(datetime.now(timezone.utc))
                results.append(call_with_retry(row, transport, **retry_options))
            out = pdf[columns].copy()
            out["requested_at"] = pd.Series(pd.to_datetime(started, utc=True), index=pdf.index)
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["attempts"] = pd.array([r[1] for r in results], dtype="Int32")
            out["body"] = [r[2] for r in results]
            out["error"] = [r[3] for r in results]
            yield out

    callers = partitions or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(callers).mapInPandas(call_batches, schema)


def params_map(pairs: dict[str, Column]) -> Column:
    """A MAP<STRING,STRING> of request parameters from named columns."""
    items = []
    for key, value in pairs.items():
        items += [F.lit(key), value.cast("string")]
    return F.create_map(*items)
