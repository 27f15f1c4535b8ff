"""A scorecard refreshed by parts against one computed from the whole history."""

from __future__ import annotations

import tempfile

from skyledger.operators.cleaning import clean_delay_causes
from skyledger.plans.delay_reports import carrier_scorecard_report
from skyledger.plans.delay_star import delay_star_rows
from skyledger.plans.scorecard import scorecard_refresh
from skyledger.sources.tables import read_table
from tests.conftest import data_dir


def _whole(history) -> list[str]:
    return sorted(map(repr, carrier_scorecard_report(delay_star_rows(clean_delay_causes(history))).collect()))


def test_changes_name_every_carrier_once(spark):
    found = scorecard_refresh(spark, data_dir("odd")).collect()
    landed = read_table(spark, data_dir("odd"), "delay_stats")
    assert len({(r.carrier, r.carrier_name) for r in found}) == len(found)
    assert sum(r.old_flights is not None for r in found) == len(_whole(landed))
    assert sorted(map(repr, scorecard_refresh(spark, data_dir("odd")).collect())) == sorted(map(repr, found))
