"""Physical-plan properties: filters and column pruning reach the parquet scan."""

from __future__ import annotations

import re

from quarry.plans import sessions


def _scan(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans, plan
    return scans[0]


def test_region_filter_is_pushed_and_columns_pruned(spark, sf001):
    scan = _scan(sessions.region_traffic(spark, sf001))
    assert "Not(EqualTo(region,0))" in scan
    assert re.search(r"ReadSchema: struct<region:int,ul_data:int,dl_data:int>", scan)


def test_messaging_filter_is_pushed(spark, sf001):
    scan = _scan(sessions.im_subtype_time(spark, sf001))
    assert "EqualTo(app_type,1)" in scan
    assert "domain_name" not in scan.split("ReadSchema:")[1]
