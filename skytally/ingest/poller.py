"""Poll the weather service for each city, land the responses, and store the valid ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skytally.ingest.loading import validate_for_storage, store_requests
from skytally.sources.table import Table
from skytally.sources.weather_service import ATTEMPTS, WeatherService, fetch

SWEEP_SECONDS = 120

_LAST_REQUEST_ID = "last_request_id"
_LAST_SWEEP = "last_sweep"


def poll_to_landing(
    locations: DataFrame,
    service: WeatherService,
    landing_path: str,
    marks: Mapping | None = None,
) -> DataFrame:
    """Poll every location, append the attempts to the table at `landing_path`, and return them read back.

    `marks` identifies a streaming micro-batch. If that batch is already committed, its stored responses are
    returned without calling the service again.
    """
    table = Table(locations.sparkSession, landing_path, ATTEMPTS)
    if not table.has_reached(marks):
        last_request_id = table.marks.get(_LAST_REQUEST_ID, 0)
        write_metrics = Observation()
        max_request_id = F.greatest(F.max("request_id"), F.lit(last_request_id)).alias(
            _LAST_REQUEST_ID
        )
        staged = table.stage(
            fetch(locations, service, last_request_id + 1).observe(
                write_metrics, max_request_id
            )
        )
        table.commit(
            staged, marks={**(marks or {}), **write_metrics.get, _LAST_SWEEP: staged}
        )
    return table.read(table.marks[_LAST_SWEEP])


def run_sweep(
    locations: DataFrame,
    service: WeatherService,
    landing_path: str,
    target: str,
    quarantine: str,
    *,
    double_write: bool = False,
    marks: Mapping | None = None,
) -> DataFrame:
    """Poll every location once and return the rows appended to the operational table at `target`."""
    attempts = poll_to_landing(locations, service, landing_path, marks)
    return store_requests(
        validate_for_storage(attempts),
        target,
        quarantine,
        double_write=double_write,
        marks=marks,
    )
