"""Rate-limited HTTP client for a statistics service, used as the `fetch` function of a `ServiceSource`."""

import json
import time
from collections.abc import Callable, Sequence
from urllib.parse import quote_plus
from urllib.request import Request, urlopen

from seriesmart.functions.values import MASK
from seriesmart.sources.fetching import Fetch

# Delay the service requires between consecutive requests on one connection.
PAUSE_SECONDS = 5.0


def http_fetch(
    url: str,
    access_key: str,
    pause_seconds: float = PAUSE_SECONDS,
    timeout_seconds: float = 60.0,
    open_url: Callable = urlopen,
) -> Fetch:
    """Return a `fetch` function that POSTs `{"series": [...], "start_year": ..., "end_year": ...}` to `url?key=...`.

    The function sleeps for `pause_seconds` before each request. The access key is held only in the closure and
    is masked in error messages.
    """
    request_url = f"{url}{'&' if '?' in url else '?'}key={quote_plus(access_key)}"
    secrets = [secret for secret in (quote_plus(access_key), access_key) if secret]

    def fetch(series: Sequence[str], start_year: int, end_year: int) -> str:
        time.sleep(pause_seconds)
        payload = json.dumps(
            {"series": list(series), "start_year": start_year, "end_year": end_year}
        )
        try:
            request = Request(
                request_url, payload.encode(), {"Content-Type": "application/json"}
            )
            with open_url(request, timeout=timeout_seconds) as response:
                return response.read().decode()
        except Exception as exc:
            message = f"{type(exc).__name__}: {exc}"
            for secret in secrets:
                message = message.replace(secret, MASK)
            raise ConnectionError(message) from None

    return fetch
