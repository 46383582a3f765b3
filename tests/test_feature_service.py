"""Tests for pagination, retries and resumable scans, using a fake feature service."""

import io
import json
import logging
import sys
from dataclasses import dataclass, field
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle

from cinderband import cli
from cinderband.errors import ServiceError
from cinderband.plans.updates import open_fire_store
from cinderband.sources import feature_service
from cinderband.sources.feature_service import (
    FeatureServiceClient,
    PagingConfig,
    RestService,
    scan_service,
)
from cinderband.sources.inputs import InputReader

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_WAIT_PAGING = PagingConfig(wait_s=0)


@dataclass
class FakeFeatureService:
    keys: list[int]
    largest_page: int = 250
    broken_keys: range = range(0)
    overcount: int = 0
    sizes: list[int] = field(default_factory=list)

    def count(self):
        return json.dumps({"count": len(self.keys) + self.overcount})

    def page(self, after, size):
        self.sizes.append(size)
        if size > self.largest_page or (size > 1 and after in self.broken_keys):
            return json.dumps({"error": {"code": 500}})
        keys = [key for key in self.keys if key > after][:size]
        return json.dumps(
            {"features": [{"properties": {"OBJECTID": key}} for key in keys]}
        )


class DuplicateJsonKeyService(FakeFeatureService):
    def page(self, after, size):
        return (
            super()
            .page(after, size)
            .replace('"OBJECTID"', '"x": 1, "x": 2, "OBJECTID"')
        )


def collect_object_ids(df):
    return sorted(row.objectid for row in df.select("objectid").collect())


def test_page_size_halves_on_failure_and_doubles_after_full_page():
    service = FakeFeatureService(list(range(600)))
    assert (
        len(list(FeatureServiceClient(service, NO_WAIT_PAGING).pages(-1, 10**9))) == 3
    )
    assert service.sizes == [1000, 500, 250, 500, 250, 500, 250, 250]


def test_retries_with_backoff_and_raises_after_five_attempts(monkeypatch):
    delays = []
    service = FakeFeatureService([1], largest_page=0)
    monkeypatch.setattr(feature_service.time, "sleep", delays.append)
    with pytest.raises(ServiceError, match="5 attempts"):
        list(FeatureServiceClient(service, PagingConfig(largest=300)).pages(-1, 10))
    assert (service.sizes, delays) == ([300, 150, 75, 50, 50], [2, 4, 6, 8])


@pytest.mark.parametrize(
    "keys",
    [[], [7], [-5, *range(0, 9000, 7), 10**15, 2**63 - 1]],
    ids=["none", "one", "gaps"],
)
def test_scan_returns_each_feature_exactly_once(spark, tmp_path, keys):
    fires_df = scan_service(
        FakeFeatureService(keys), open_fire_store(spark, str(tmp_path)), NO_WAIT_PAGING
    )
    assert collect_object_ids(fires_df) == keys


def test_key_ranges_are_balanced_despite_large_key_gap():
    keys = [*range(8000), 10**17]
    ranges = FeatureServiceClient(FakeFeatureService(keys), NO_WAIT_PAGING).key_ranges(
        -1, 9
    )
    counts = [sum(lower < key <= upper for key in keys) for lower, upper in ranges]
    assert sum(counts) == len(keys) and 0 < min(counts) and max(counts) <= 1024


def test_failed_scan_resumes_after_last_completed_batch(spark, tmp_path, caplog):
    keys = list(range(0, 40_000, 20))
    store = open_fire_store(spark, str(tmp_path))
    options = {"paging": NO_WAIT_PAGING, "connections": 2, "features_per_range": 300}
    with pytest.raises(Exception, match="giving up"):
        scan_service(
            FakeFeatureService(keys, broken_keys=range(25_000, 30_000)),
            store,
            **options,
        )
    stored_ids = collect_object_ids(store.read())
    assert 0 < len(stored_ids) < len(keys) and stored_ids == keys[: len(stored_ids)]
    assert (
        collect_object_ids(
            scan_service(FakeFeatureService(keys, overcount=1), store, **options)
        )
        == keys
    )
    assert "advertised 2001 features, but 2000" in caplog.text


def test_fetch_command_writes_fire_history_input(spark, tmp_path, monkeypatch, caplog):
    for keys in ([3, 5], [3, 5, 8]):
        service = FakeFeatureService(keys, largest_page=1000)
        monkeypatch.setattr(cli, "RestService", lambda url, service=service: service)
        with caplog.at_level(logging.INFO, "cinderband"):
            cli.main(["fetch", "https://example.org/layer/0", str(tmp_path)])
        assert (
            collect_object_ids(InputReader(spark, str(tmp_path)).read("fire_history"))
            == keys
        )


def test_rest_service_uses_keyset_pagination(monkeypatch):
    monkeypatch.setattr(
        feature_service, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    params = parse_qs(
        urlparse(RestService("https://example.org/layer/0").page(41, 500)).query
    )
    assert (params["where"], params["resultRecordCount"]) == (["OBJECTID>41"], ["500"])
    assert "resultOffset" not in params


def test_scan_keeps_features_with_duplicate_json_keys(spark, tmp_path):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    fires_df = scan_service(
        DuplicateJsonKeyService([1, 2, 3]),
        open_fire_store(spark, str(tmp_path)),
        NO_WAIT_PAGING,
    )
    assert collect_object_ids(fires_df) == [1, 2, 3]
