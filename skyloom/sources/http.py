"""Fetch a DataFrame of URLs in parallel on the executors."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from skyloom.parameters import validate_count, validate_number
from skyloom.session import get_shuffle_partitions

DEFAULT_TIMEOUT = 10.0
MIN_ERROR_STATUS = 400
REPLY_SCHEMA = "status_code int, body string, error string, error_detail string"
# A task flushes its buffered responses once their bodies total this many characters.
BATCH_CHARACTERS = 16 << 20
# Queue size as a multiple of the concurrency, so that one slow response rarely leaves the other threads idle.
QUEUE_DEPTH = 4


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body; HTTP error statuses do not raise."""
    deadline = time.monotonic() + timeout
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        content = bytearray()
        # With only the socket timeout, a server that sends its body slowly could block a task indefinitely.
        while chunk := response.read1():
            content += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"the body took more than {timeout} seconds")
        return response.status, content.decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


def _is_timeout(error: Exception) -> bool:
    return isinstance(error, TimeoutError) or isinstance(
        getattr(error, "reason", None), TimeoutError
    )


@dataclass(frozen=True)
class Client:
    """A configurable client for fetching URLs.

    Attributes:
        fetcher: Called as ``fetcher(url, timeout=seconds, **kwargs)``; returns status and body, or raises.
        timeout: Per-request timeout in seconds.
        argument_cols: Columns passed to the fetcher as keyword arguments, such as a token; excluded from the output.
        schemes: Allowed URL prefixes, or None to leave validation to the fetcher.
        requests_per_task: Maximum number of concurrent requests per task.
    """

    fetcher: Callable[..., tuple[int | None, str | None]] = http_get
    timeout: float = DEFAULT_TIMEOUT
    argument_cols: Sequence[str] = ()
    schemes: tuple[str, ...] | None = ("http://", "https://")
    requests_per_task: int = 8

    def __post_init__(self) -> None:
        validate_number(self.timeout, "timeout")
        validate_count(self.requests_per_task, "requests_per_task", minimum=1)
        if self.timeout <= 0:
            raise ValueError(f"timeout must be positive, got {self.timeout!r}")

    def fetch(self, url: str | None, fetcher_kwargs: dict) -> dict:
        """Fetch one URL and return a response record; failures are reported in ``error`` rather than raised."""
        if url is None or (self.schemes and not url.startswith(self.schemes)):
            return {"error": "bad_url"}
        try:
            status, body = self.fetcher(url, timeout=self.timeout, **fetcher_kwargs)
            # Convert here so that a schema mismatch fails only this request, not the whole batch.
            status, body = (
                pa.scalar(status, pa.int32()).as_py(),
                pa.scalar(body, pa.string()).as_py(),
            )
        except Exception as error:
            return {
                "error": "timeout" if _is_timeout(error) else "no_reply",
                "error_detail": repr(error),
            }
        if status is None:
            return {"body": body, "error": "no_reply"}
        return {
            "status_code": status,
            "body": body,
            "error": "http_error" if status >= MIN_ERROR_STATUS else None,
        }


HTTP_CLIENT = Client()


def http_json_source(
    urls: DataFrame, url_col: str = "url", client: Client = HTTP_CLIENT
) -> DataFrame:
    """Fetch each row's URL and add ``status_code``, ``body``, ``error`` and ``error_detail``.

    ``error`` is ``bad_url``, ``timeout``, ``no_reply``, ``http_error`` or null; a failed request does not
    stop the others. Every action on the result resends the requests, so write it to a table first.
    """
    passthrough_schema = urls.drop(*client.argument_cols).schema
    response_schema = StructType.fromDDL(REPLY_SCHEMA)
    response_type = to_arrow_type(response_schema)

    def iter_responses(
        batch: pa.RecordBatch, pool: ThreadPoolExecutor
    ) -> Iterator[dict]:
        futures: deque[Future] = deque()
        for row in batch.select([url_col, *client.argument_cols]).to_pylist():
            futures.append(pool.submit(client.fetch, row.pop(url_col), row))
            if len(futures) >= QUEUE_DEPTH * client.requests_per_task:
                yield futures.popleft().result()
        yield from (future.result() for future in futures)

    def fetch_batch(
        batch: pa.RecordBatch, pool: ThreadPoolExecutor
    ) -> Iterator[pa.RecordBatch]:
        responses, buffered_chars = [], 0
        for num_fetched, response in enumerate(iter_responses(batch, pool), start=1):
            responses.append(response)
            buffered_chars += len(response.get("body") or "")
            if buffered_chars >= BATCH_CHARACTERS or num_fetched == len(batch):
                input_rows = batch.select(passthrough_schema.names)[
                    num_fetched - len(responses) : num_fetched
                ]
                response_array = pa.array(responses, response_type)
                yield pa.record_batch(
                    [*input_rows.columns, *response_array.flatten()],
                    passthrough_schema.names + response_schema.names,
                )
                responses, buffered_chars = [], 0

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.requests_per_task) as pool:
            for batch in batches:
                yield from fetch_batch(batch, pool)

    # Latency, not data volume, dominates the cost. Hashing whole rows also avoids skew from repeated URLs.
    partitioned = urls.repartition(
        get_shuffle_partitions(urls.sparkSession), *passthrough_schema.names
    )
    return partitioned.mapInArrow(
        fetch_partition, StructType([*passthrough_schema, *response_schema])
    )
