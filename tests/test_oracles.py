"""Every job with a SQL version returns the same rows as DuckDB over the same files."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same

MODULES = ["talonario.plans.rental", "talonario.plans.consulting", "talonario.plans.payroll",
           "talonario.plans.tiers", "talonario.plans.library", "talonario.plans.quality",
           "talonario.plans.loading", "talonario.plans.layouts", "talonario.plans.nightly",
           "talonario.plans.payroll_cycle", "talonario.plans.workload", "talonario.plans.collection",
           "talonario.plans.clients", "talonario.plans.printing", "talonario.plans.live_views",
           "talonario.plans.nightly_load", "talonario.plans.ledger", "talonario.plans.closing",
           "talonario.plans.letting", "talonario.streaming.jobs"]


def _pairs():
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, "run_" + attr[:-4].lower(), None)
                if job is not None:
                    yield pytest.param(job, getattr(module, attr), id=attr[:-4].lower())


PAIRS = list(_pairs())


def test_every_job_has_a_pair():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_at_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_folder_layout(data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.isdir(os.path.join(data_root, sf))
