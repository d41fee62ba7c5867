"""Requests to the exchange's ticker API, made by tasks, with every attempt kept as a row."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from quotemill.schema import TABLE_SCHEMAS

# The retry policy: attempts per request, the first pause (which then doubles), and the wait for a response.
MAX_ATTEMPTS = 5
INITIAL_BACKOFF_S = 2.0
TIMEOUT_S = 15.0

Response = tuple[int | None, str | None]


def http_get(url: str) -> Response:
    """The status and body of one GET request. Both are None if no response came."""
    try:
        with urlopen(url, timeout=TIMEOUT_S) as response:
            return response.status or HTTPStatus.OK.value, response.read().decode(
                errors="replace"
            )
    except HTTPError as refusal:
        return refusal.code, None
    except (OSError, HTTPException):
        return None, None


def fetch_responses(
    requests: DataFrame,
    get: Callable[[str], Response] = http_get,
    first_pause_s: float = INITIAL_BACKOFF_S,
) -> DataFrame:
    """Try each request (`request_id`, `run_id`, `url`) and give its attempts as `api_responses` rows.

    The requests are made each time the result is computed, so write it before using it. As many
    run at once as `requests` has partitions.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples():
                tried = pd.DataFrame(
                    fetch_with_retries(request.url, get, first_pause_s)
                ).astype({"http_status": "Int32"})
                yield tried.assign(request_id=request.request_id, run_id=request.run_id)

    return requests.mapInPandas(fetch, TABLE_SCHEMAS["api_responses"])


def fetch_with_retries(
    url: str, get: Callable[[str], Response], first_pause_s: float
) -> Iterator[dict]:
    """Ask until status 200 brings valid JSON or the attempts are used up, pausing ever longer between them."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        if attempt > 1:
            time.sleep(first_pause_s * 2 ** (attempt - 2))
        sent_at = datetime.now(timezone.utc)
        status, body = get(url)
        yield {
            "attempt": attempt,
            "sent_at": sent_at,
            "http_status": status,
            "body": body,
        }
        if status == HTTPStatus.OK and _is_valid_json(body):
            return


def _is_valid_json(body: str | None) -> bool:
    try:
        # `int` rejects NaN and Infinity, which Python would accept although JSON has neither.
        json.loads(body or "", parse_constant=int)
    except ValueError:
        return False
    return True
