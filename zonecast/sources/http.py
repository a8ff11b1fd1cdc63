"""A live HTTP JSON source: one GET per row, retried, outcomes as columns.

Each row's URL is requested from the executors with ``mapInPandas``, one
transport per task.  An attempt succeeds when the answer is a 200 whose body
is a JSON object; connection errors, timeouts, any other status and other
bodies are retried, waiting ``waits[i]`` seconds before retry ``i + 1``.  A
NULL URL is never sent: it has 0 attempts and the error ``no url``.  The result keeps every input column and adds:

* ``status``: HTTP status of the last attempt (NULL when no answer came);
* ``body``: the body of the successful attempt, else NULL;
* ``attempts``: how many attempts were made;
* ``error``: NULL on success, else the last error.

With ``on_error="fail"`` a request that exhausts its attempts fails the task
and so the job, as the collection job requires; ``"keep"`` returns the
failed rows with their error instead.

The credential never enters a plan or a table: the transport appends it when
it sends a request.  ``parallelism`` bounds how many tasks call the endpoint
at once.

With ``recorded`` the endpoint is played by a recording: that column holds
each row's own replies (``zonecast.sources.recording``), which answer the
same loop in place of a transport.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from zonecast.sources.recording import RecordedReplies

# (url, timeout seconds) -> (status, body text); raises on transport errors.
Transport = Callable[[str, float], tuple[int, str]]

ADDED_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
]


class UrlTransport:
    """GET with the standard library; appends ``<key_param>=<api_key>`` when a key is given."""

    def __init__(self, api_key: str | None = None, key_param: str = "appid"):
        self.api_key = api_key
        self.key_param = key_param

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        import urllib.error
        import urllib.request

        if self.api_key:
            url = f"{url}{'&' if '?' in url else '?'}{self.key_param}={self.api_key}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def _is_json_object(text: str | None) -> bool:
    def refuse(token: str):
        raise ValueError(f"{token} is not JSON")

    try:
        return isinstance(json.loads(text or "", parse_constant=refuse), dict)
    except ValueError:
        return False


# (status, body, attempts used, error) of a request.
Outcome = tuple[int | None, str | None, int, str | None]


def fetch_together(
    requests: Sequence[tuple[str | None, Transport]],
    timeout: float = 5.0,
    attempts: int = 3,
    waits: Sequence[float] = (1.0, 2.0),
    sleep: Callable[[float], None] = time.sleep,
) -> list[Outcome]:
    """The outcomes of several requests (url, transport).

    Each attempt goes through all requests that have no answer yet, and the
    wait before the next one is shared: it takes as long for a thousand
    failed requests as for one.
    """
    outcomes: list[Outcome] = [(None, None, 0, "no url")] * len(requests)
    open_requests = [i for i, (url, _) in enumerate(requests) if url is not None]
    for attempt in range(1, attempts + 1):
        if attempt > 1 and open_requests:
            sleep(waits[min(attempt - 2, len(waits) - 1)] if waits else 0.0)
        failed = []
        for i in open_requests:
            url, send = requests[i]
            try:
                status, text = send(url, timeout)
            except Exception as err:
                outcomes[i] = None, None, attempt, f"{type(err).__name__}: {err}"
            else:
                if status == 200 and _is_json_object(text):
                    outcomes[i] = status, text, attempt, None
                    continue
                outcomes[i] = status, None, attempt, "not json" if status == 200 else f"http {status}"
            failed.append(i)
        open_requests = failed
    return outcomes


def fetch_with_retry(
    url: str,
    transport: Transport,
    timeout: float = 5.0,
    attempts: int = 3,
    waits: Sequence[float] = (1.0, 2.0),
    sleep: Callable[[float], None] = time.sleep,
) -> Outcome:
    """(status, body, attempts used, error) of one request."""
    return fetch_together([(url, transport)], timeout, attempts, waits, sleep)[0]


def fetch_json(
    df: DataFrame,
    url_col: str = "url",
    transport: Transport | None = None,
    timeout: float = 5.0,
    attempts: int = 3,
    waits: Sequence[float] = (1.0, 2.0),
    on_error: str = "fail",
    parallelism: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    recorded: str | None = None,
) -> DataFrame:
    """Request every row's URL; see the module docstring for the added columns."""
    if on_error not in ("fail", "keep"):
        raise ValueError("on_error is 'fail' or 'keep'")
    send = transport or UrlTransport()
    existing = [f for f in df.schema.fields if f.name not in {a.name for a in ADDED_FIELDS}]
    schema = T.StructType([f for f in existing if f.name != recorded] + ADDED_FIELDS)
    source = df.select(*[f.name for f in existing])
    if parallelism:
        source = source.repartition(parallelism)
    waits = tuple(waits)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            senders = map(RecordedReplies, batch.pop(recorded)) if recorded else repeat(send)
            results = fetch_together(list(zip(batch[url_col], senders)), timeout, attempts, waits, sleep)
            if on_error == "fail":
                failed = [(u, r[3]) for u, r in zip(batch[url_col], results) if r[3] is not None]
                if failed:
                    raise RuntimeError(f"request failed after {attempts} attempts: {failed[0][1]}")
            out = batch.copy()
            out["status"] = pd.array([r[0] for r in results], dtype="Int32")
            out["body"] = [r[1] for r in results]
            out["attempts"] = pd.array([r[2] for r in results], dtype="Int32")
            out["error"] = [r[3] for r in results]
            yield out

    return source.mapInPandas(fetch, schema)
