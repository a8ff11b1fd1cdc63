"""A recording of the HTTP endpoint that answers requests again.

The recording is a table of replies: ``url``, ``attempt`` (the how-manieth
request of that URL it answered), ``status``, ``transport_error`` and
``body``.  ``with_replies`` gives every request the replies to its URL as one
column, a join on the URL, so that each task has what it needs to answer its
own requests and no executor holds the recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPTS = 3


def replies_by_url(replies: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """(url, replies): at most one reply for each of the first ``attempts`` attempts, the one recorded first."""
    reply = F.struct("attempt", "status", "transport_error", "body")
    first = replies.where(F.col("attempt").between(1, attempts)).groupBy("url", "attempt").agg(F.min_by(reply, "reply_id").alias("reply"))
    return first.groupBy("url").agg(F.collect_list("reply").alias("replies"))


def with_replies(requests: DataFrame, replies: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """``requests`` (url) with the column ``replies``, NULL where the URL is NULL or was never recorded."""
    return requests.join(replies_by_url(replies, attempts), "url", "left").select(*requests.columns, "replies")


class RecordedReplies:
    """A transport for one request: its k-th call gives the reply to attempt k.

    An attempt without a recorded reply gets no response, like one whose
    connection failed.
    """

    def __init__(self, replies):
        self.by_attempt = {r["attempt"]: r for r in replies} if replies is not None else {}
        self.calls = 0

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        self.calls += 1
        reply = self.by_attempt.get(self.calls)
        if reply is None:
            raise ConnectionError("no reply recorded")
        if reply["status"] is None:
            kind = TimeoutError if "timeout" in (reply["transport_error"] or "") else ConnectionError
            raise kind(reply["transport_error"])
        return int(reply["status"]), reply["body"]
