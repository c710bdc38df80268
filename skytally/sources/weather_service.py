"""Concurrent weather API requests for a list of cities."""

import re
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schemas import RESPONSES, to_ddl
from skytally.session import parallelism

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTEMPTS = {**RESPONSES, "location_id": "bigint"}

REDACTED = "***"


@dataclass(frozen=True)
class Request:
    """An HTTP GET request. `location` is the full city list row, for transports that route by its columns."""

    url: str
    params: Mapping[str, str] = field(repr=False)
    timeout_s: float
    location: Mapping[str, object]


# Returns the response's status code and body, or raises OSError or HTTPException if no response is received.
Transport = Callable[[Request], tuple[int, str | None]]


def http_get(request: Request) -> tuple[int, str]:
    """Send a GET request (the default transport). Verifies TLS certificates and does not raise on error statuses."""
    try:
        response = urlopen(
            f"{request.url}?{urlencode(request.params)}", timeout=request.timeout_s
        )
    except HTTPError as error_response:
        response = error_response
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Weather API client. `connections` limits concurrent requests and defaults to one per core."""

    url: str
    key: str = field(repr=False)
    transport: Transport = http_get
    units: str = "metric"
    timeout_s: float = 10
    connections: int | None = None

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError("the weather service needs a key")

    def attempt(self, location: Mapping[str, object]) -> dict:
        """Request the weather for one location. Failures are recorded with the API key redacted and never retried."""
        params = {"q": location["city"], "appid": self.key, "units": self.units}
        row = {
            "location_id": location["location_id"],
            "city": location["city"],
            "trace_id": uuid4().hex,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }
        start_time = time.perf_counter()
        try:
            status_code, body = self.transport(
                Request(self.url, params, self.timeout_s, location)
            )
        except (OSError, HTTPException) as error:
            return {
                **row,
                "error": self._without_key(
                    re.sub(r"(?<=appid=)[^& ]*", REDACTED, str(error))
                ),
            }
        elapsed_s = time.perf_counter() - start_time
        return {
            **row,
            "status_code": status_code,
            "elapsed_s": elapsed_s,
            "body": body and self._without_key(body),
        }

    def _without_key(self, text: str) -> str:
        return text.replace(self.key, REDACTED).replace(quote_plus(self.key), REDACTED)


def fetch(
    locations: DataFrame, service: WeatherService, first_request_id: int = 1
) -> DataFrame:
    """Return one `ATTEMPTS` row per location, including failures, with unique ids starting at `first_request_id`.

    Every action on the result resends the requests, so write it once and read it back for further processing.
    Requests are I/O-bound, so each task runs several concurrently if the connection limit exceeds the core count.
    """
    num_cores = parallelism(locations.sparkSession)
    max_connections = service.connections or num_cores
    num_tasks = min(max_connections, num_cores)
    schema = StructType.fromDDL(to_ddl(ATTEMPTS))
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        request_ids = count(
            first_request_id + TaskContext.get().partitionId(), num_tasks
        )
        with ThreadPoolExecutor(max_connections // num_tasks) as pool:
            for batch in batches:
                attempts = pool.map(service.attempt, batch.to_pylist())
                rows = [
                    {"request_id": next(request_ids), **attempt} for attempt in attempts
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return locations.repartition(num_tasks, "location_id").mapInArrow(
        fetch_partition, schema
    )
