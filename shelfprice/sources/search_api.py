"""Requesting search results for many terms in parallel and landing the responses.

Terms are a DataFrame; each Spark task sends the requests of its partition
through a transport the caller supplies, so concurrency is the partition
count and tests run offline with a stand-in transport. Every request becomes
one landed row, failures included (status NULL and the error text on a
timeout), so nothing is lost and parsing happens later from the landed text.
"""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.tasks import ship_by_value

ship_by_value(__name__)

# (term, page, geo[, context]) -> (status, body, error)
Transport = Callable[..., tuple[int | None, str | None, str | None]]

LANDED_SCHEMA = ("term_id bigint, term string, page int, geo string, requested_at timestamp, status int, "
                 "body string, error string, landed_at timestamp")


def http_transport(url: str, headers: dict[str, str], timeout: float = 30.0) -> Transport:
    """A transport doing one GET per request with ``query``, ``page`` and ``geo`` parameters."""

    def send(term: str, page: int, geo: str):
        query = urllib.parse.urlencode({"query": term, "page": str(page), "geo": geo})
        request = urllib.request.Request(f"{url}?{query}", headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace"), f"HTTP {exc.code}"
        except Exception as exc:  # timeouts and connection failures are landed as rows
            return None, None, f"{type(exc).__name__}: {exc}"

    return send


def _fetcher(transport: Transport, page: int, geo: str):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for term_id, term, *context in zip(*(batch[c] for c in batch.columns)):
                requested = pd.Timestamp.now(tz="UTC")
                try:
                    status, body, error = transport(term, page, geo, *context)
                except Exception as exc:  # a failing transport must not fail the task
                    status, body, error = None, None, f"{type(exc).__name__}: {exc}"
                out.append({"term_id": term_id, "term": term, "page": page, "geo": geo, "requested_at": requested,
                            "status": status, "body": body, "error": error,
                            "landed_at": pd.Timestamp.now(tz="UTC")})
            frame = pd.DataFrame(out, columns=["term_id", "term", "page", "geo", "requested_at", "status", "body",
                                               "error", "landed_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame
    return fetch


def fetch_search(terms: DataFrame, transport: Transport, page: int = 1, geo: str = "US",
                 partitions: int | None = None, context: str | None = None) -> DataFrame:
    """One request per row of ``terms`` (term_id, term); returns the landed responses.

    ``context`` names a column that the transport gets too, such as a page token or a recorded answer.
    """
    source = terms.select("term_id", "term", *[context] * (context is not None))
    if partitions:
        source = source.repartition(partitions)
    return source.mapInPandas(_fetcher(transport, page, geo), LANDED_SCHEMA)


def distinct_terms_to_fetch(search_terms: DataFrame) -> DataFrame:
    """Each exact term text once (primary list first, then secondary-only texts), with its smallest id."""
    return search_terms.groupBy("term").agg(F.min("term_id").alias("term_id")).select("term_id", "term")


def land(responses: DataFrame, path: str) -> DataFrame:
    """Lands responses in a part of their own below ``path`` and returns that part only.

    Earlier parts stay; reading ``path`` gives all of them with their ``landing``.
    """
    part = os.path.join(path, f"landing={uuid.uuid4().hex}")
    responses.write.parquet(part)
    return responses.sparkSession.read.parquet(part)


def canned_transport(bodies: dict[str, str]) -> Transport:
    """A transport answering from a dictionary of term to body (404 for unknown terms)."""
    frozen = dict(bodies)

    def send(term: str, page: int, geo: str):
        if term in frozen:
            return 200, frozen[term], None
        return 404, json.dumps({"message": "not found"}), "HTTP 404"

    return send
