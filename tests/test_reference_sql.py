"""Every plan function that has a ``NAME_SQL`` constant beside it must return
the same rows as that SQL run by DuckDB over the same tables, and so must every
streaming job, held against the SQL of its batch version."""

from __future__ import annotations

import importlib
import inspect

import pytest

from quarry.plans import capture, evaluation, sessions, text
from quarry.streaming import jobs
from tests.compare import assert_same_rows, duck

PLAN_MODULES = [
    "quarry.plans.sessions",
    "quarry.plans.capture",
    "quarry.plans.classifier_inputs",
    "quarry.plans.evaluation",
    "quarry.plans.classifiers",
    "quarry.plans.text",
]
STREAMED = {
    jobs.streaming_app_traffic: sessions.APP_TRAFFIC_SQL,
    jobs.streaming_domain_traffic: sessions.DOMAIN_TRAFFIC_SQL,
    jobs.streaming_region_users: sessions.REGION_USERS_SQL,
    jobs.streaming_word_count: text.WORD_COUNT_SQL,
    jobs.streaming_confusion_counts: evaluation.CONFUSION_COUNTS_SQL,
    jobs.streaming_capture_ingest: capture.CAPTURE_TO_SESSION_TABLE_SQL,
}


def _pairs():
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(mod_name)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if sql is not None and fn.__module__ == mod_name:
                yield pytest.param(fn, sql, id=name)
    for fn, sql in STREAMED.items():
        yield pytest.param(fn, sql, id=fn.__name__)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", list(_pairs()))
def test_query_matches_reference_sql(spark, fn, sql, folder):
    from tests.conftest import data_root
    import os

    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(fn(spark, data_dir), duck(data_dir), sql)
