"""A parallel, resumable scan of a feature service using keyset pagination.

Unlike offset pagination, keyset pagination costs the same at any depth and lets the scan be split
into key ranges. The service is limited by response size rather than row count, so each task
reduces its page size on failure and increases it again on success.
"""

import heapq
import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from itertools import batched, pairwise
from typing import Protocol
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, when

from cinderband.config import GDA94
from cinderband.errors import ServiceError
from cinderband.sources.feed import PROPERTIES, classify_responses, features_to_rows
from cinderband.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

KEY_FIELD = PROPERTIES["objectid"]
_MIN_KEY_SENTINEL = -(2**63)
_MAX_KEY = 2**63 - 1

# (exclusive lower bound, inclusive upper bound)
KeyRange = tuple[int, int]


class FeatureService(Protocol):
    """A feature service. Both methods return the response body; tasks get a pickled copy."""

    def count(self) -> str:
        """Request the total feature count."""

    def page(self, after: int, size: int) -> str:
        """Request the next ``size`` features with keys above ``after``, ascending, as GeoJSON."""


@dataclass(frozen=True)
class RestService:
    """A feature layer behind a GeoServices REST ``query`` endpoint."""

    layer_url: str
    timeout_s: float = 300

    def count(self) -> str:
        return self._query(where="1=1", returnCountOnly="true", f="json")

    def page(self, after: int, size: int) -> str:
        return self._query(
            where=f"{KEY_FIELD}>{after}",
            outFields=",".join(PROPERTIES.values()),
            orderByFields=f"{KEY_FIELD} ASC",
            resultRecordCount=size,
            outSR=GDA94,
            f="geojson",
        )

    def _query(self, **parameters: object) -> str:
        url = f"{self.layer_url}/query?{urlencode(parameters)}"
        with urlopen(url, timeout=self.timeout_s) as response:
            return response.read().decode()


@dataclass(frozen=True)
class PagingConfig:
    """Page size and retry settings. Backoff is linear: ``wait_s`` times the attempt number."""

    largest: int = 1000
    smallest: int = 50
    attempts: int = 5
    wait_s: float = 2.0


class FeatureServiceClient:
    """A feature service client with retries and an adaptive page size."""

    def __init__(self, service: FeatureService, paging: PagingConfig):
        self.service = service
        self.paging = paging
        self.size = paging.largest

    def count(self) -> int:
        """Return the feature count advertised by the service."""
        return self._ask(self.service.count, "count")[1]

    def pages(self, after: int, upto: int) -> Iterator[str]:
        """Yield the response bodies of the pages covering the key range ``(after, upto]``."""
        while after < upto:
            body, keys = self._page(after)
            if not keys:
                return
            yield body
            if len(keys) == self.size:
                self.size = min(2 * self.size, self.paging.largest)
            after = max(keys)

    def key_ranges(self, after: int, max_ranges: int) -> list[KeyRange]:
        """Split the keys above ``after`` into at most ``max_ranges`` non-empty ranges.

        Repeatedly bisects the widest range. A single-row request finds the first key in the upper
        half, so no task is assigned to a gap in the key space, however wide.
        """
        first_key = self._next_key(after)
        if first_key is None:
            return []
        range_heap = [(first_key - _MAX_KEY, first_key, _MAX_KEY)]
        while len(range_heap) < max_ranges and -range_heap[0][0] > self.paging.smallest:
            _, low, high = heapq.heappop(range_heap)
            middle = (low + high) // 2
            heapq.heappush(range_heap, (low - middle, low, middle))
            if (key := self._next_key(middle)) is not None and key <= high:
                heapq.heappush(range_heap, (key - high, key, high))
        return list(pairwise([*sorted(low - 1 for _, low, _ in range_heap), _MAX_KEY]))

    def _next_key(self, after: int) -> int | None:
        return max(self._page(after, 1)[1], default=None)

    def _page(self, after: int, size: int | None = None) -> tuple[str, list[int]]:
        body, features = self._ask(
            lambda: self.service.page(after, size or self.size), "features"
        )
        keys = [
            (feature.get("properties") or {}).get(KEY_FIELD) for feature in features
        ]
        keys = [after if key is None else int(key) for key in keys]
        if keys and max(keys) <= after:
            raise ServiceError(f"the page after key {after} holds no later key")
        return body, keys

    def _ask(self, request: Callable[[], str], field: str) -> tuple[str, object]:
        for attempt in range(1, self.paging.attempts + 1):
            try:
                body = request()
                return body, _parse_response(body, field)
            except (OSError, HTTPException, ValueError) as error:
                last_error = error
            self.size = max(self.size // 2, self.paging.smallest)
            if attempt < self.paging.attempts:
                time.sleep(self.paging.wait_s * attempt)
        raise ServiceError(
            f"giving up after {self.paging.attempts} attempts: {last_error}"
        )


def _parse_response(body: str, field: str) -> object:
    payload = json.loads(body)
    if (
        not isinstance(payload, dict)
        or "error" in payload
        or payload.get(field) is None
    ):
        raise ValueError(f"the service answered {body:.200}")
    return payload[field]


def read_key_ranges(
    spark: SparkSession,
    service: FeatureService,
    ranges: Sequence[KeyRange],
    paging: PagingConfig,
) -> DataFrame:
    """Read the features in the given key ranges, using one task per range."""

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            after, upto = ranges[range_id]
            for body in FeatureServiceClient(service, paging).pages(after, upto):
                yield pa.record_batch(
                    {"after": [after], "upto": [upto], "response_body": [body]}
                )

    pages = spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
        fetch_pages, "after long, upto long, response_body string"
    )
    responses = classify_responses(pages.withColumn("http_status", lit(200)))
    # Fail on an unparseable page: the client has advanced past it, so skipping it would lose data.
    parse_error = raise_error(concat(lit("a page of the service is "), "outcome"))
    features = when(col("outcome") == "page", col("features")).otherwise(parse_error)
    rows = features_to_rows(responses.withColumn("features", features), "after", "upto")
    return rows.filter("objectid > after and objectid <= upto").drop(
        "after", "upto", "position"
    )


def scan_service(
    service: FeatureService,
    store: KeyedTable,
    paging: PagingConfig = PagingConfig(),
    connections: int = 8,
    features_per_range: int = 50_000,
) -> DataFrame:
    """Load all features above the store's maximum key, and return the store's contents.

    Ranges are fetched in ascending order in batches of ``connections``, and each batch is committed
    atomically. No key below the maximum stored key is ever missing, so a restart can safely
    resume from that high-water mark.
    """
    client = FeatureServiceClient(service, paging)
    expected_count = client.count()
    max_key, stored_count = get_resume_point(store, _MIN_KEY_SENTINEL)
    max_ranges = max(connections, (expected_count - stored_count) // features_per_range)
    for range_batch in batched(client.key_ranges(max_key, max_ranges), connections):
        store.append(read_key_ranges(store.spark, service, range_batch, paging))
    stored_count = store.read().count()
    if stored_count != expected_count:
        log.warning(
            "the service advertised %d features, but %d were fetched",
            expected_count,
            stored_count,
        )
    return store.read()


def get_resume_point(store: KeyedTable, start: int = -1) -> tuple[int, int]:
    """Return the maximum stored key (``start`` if the store is empty) and the row count."""
    max_key, row_count = store.read().agg(F.max("objectid"), F.count("*")).first()
    return start if max_key is None else max_key, row_count
