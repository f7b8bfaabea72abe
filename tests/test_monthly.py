"""Tests for step ordering, failure recovery and reruns of the monthly batch."""

from datetime import date

import pytest

from spokeflow.forecasting.demand_model import BoostingParams
from spokeflow.plans.monthly import STEPS, read_flows_with_forecast, run_monthly_batch
from spokeflow.sources import tables
from spokeflow.sources.landing import LandingArchive, WorkingCopy
from tests.awkward_data import LANDING_FILES, landing_table
from tests.helpers import SimulatedCrash, bag, crash_on_write

RUN_DATE = date(2026, 6, 11)
SMALL_MODEL_PARAMS = BoostingParams(n_estimators=2, max_depth=2)
FILES = {
    path: content
    for path, content in LANDING_FILES.items()
    if path.startswith("raw/a/")
}


def test_batch_stops_on_failure_and_resumes_without_duplicates(
    spark, warehouse, monkeypatch
):
    landing = WorkingCopy(LandingArchive(spark.createDataFrame(landing_table(FILES))))

    def run_batch(**options):
        return run_monthly_batch(
            RUN_DATE, landing, warehouse, boosting=SMALL_MODEL_PARAMS, **options
        )

    assert run_batch(stop_after="bronze_snapshots") == ["collect", "bronze_snapshots"]
    for crash_table, downstream_table in (
        (tables.OD_LANDED, tables.OD_ENRICHED),
        (tables.MODEL_RUNS, tables.EXPIRED_FILES),
    ):
        crash_on_write(monkeypatch, warehouse, crash_table, after=True)
        with pytest.raises(SimulatedCrash):
            run_batch()
        assert warehouse.read(downstream_table).isEmpty()
        assert landing.files().count() == len(FILES)
    assert run_batch() == ["forecast", "clean_up"]
    assert warehouse.read(tables.OD_LANDED).count() == 20
    assert warehouse.read(tables.MODEL_RUNS).count() == 1
    assert landing.files().count() == len(FILES) - 2

    flows = bag(read_flows_with_forecast(warehouse))
    assert run_batch() == list(STEPS)
    assert bag(read_flows_with_forecast(warehouse)) == flows
    assert warehouse.read(tables.MODEL_RUNS).count() == 2
