"""Send HTTP requests from the executors."""

from collections.abc import Callable, Mapping, Sequence
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import Column
from pyspark.sql import functions as F

Response = tuple[int | None, bytes | None]
Transport = Callable[[str], Response]
Parameters = Mapping[str, str | Sequence[str]]

TIMEOUT_SECONDS = 300


def get_over_http(url: str) -> Response:
    """Send a GET request and return its status and body, or ``(None, None)`` on a transport error."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status or 200, response.read()
    except HTTPError as error:
        return error.code, error.read()
    except (OSError, HTTPException):
        return None, None


def fetch_responses(
    url: Column, query: Column, query_params: Parameters, transport: Transport
) -> Column:
    """Return a ``response`` column, ``struct<http_status, body>``, that fetches each URL with its optional query."""

    # Arrow batching is disabled: the UDF is I/O-bound, and a batch of response bodies could be very large.
    @F.udf("http_status int, body binary", useArrow=False)
    def send_request(base_url: str, range_query: str | None) -> Response:
        query_string = urlencode(
            {**query_params, **({"q": range_query} if range_query else {})}, doseq=True
        )
        return transport(
            f"{base_url}{'&' if '?' in base_url else '?'}{query_string}"
            if query_string
            else base_url
        )

    return send_request.asNondeterministic()(url, query).alias("response")
