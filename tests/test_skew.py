"""A company holding a third of all engagements: results stay exact when joins split it.

The tables are copied from sf0.01, and every third engagement row is moved to company 1.
Broadcasts that adaptive execution would choose are switched off, its skew limits lowered and
the scan cut into small splits, so joins on the company run as sort-merge joins whose hot
partition is split across tasks.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from talonario.plans import clients, consulting, quality, tiers, workload
from tests.compare import TABLES, assert_same

FORCED_SPLITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


@pytest.fixture(scope="module")
def skewed(sf001) -> str:
    folder = tempfile.mkdtemp(prefix="talonario-skewed-")
    for name in TABLES:
        if name != "engagements":
            shutil.copy(os.path.join(sf001, f"{name}.parquet"), folder)
    rows = pq.read_table(os.path.join(sf001, "engagements.parquet"))
    hot = pa.array(np.arange(rows.num_rows) % 3 == 0)
    moved = pa.compute.if_else(hot, pa.scalar(1, rows.schema.field("company_id").type),
                               rows.column("company_id"))
    rows = rows.set_column(rows.schema.get_field_index("company_id"), "company_id", moved)
    # Small row groups, so the scan runs as several tasks and a hot partition can be split.
    pq.write_table(rows, os.path.join(folder, "engagements.parquet"), row_group_size=4000)
    return folder


@pytest.fixture
def split_joins(spark):
    before = {k: spark.conf.get(k, None) for k in FORCED_SPLITS}
    for k, v in FORCED_SPLITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


JOBS = {
    "dual_sector_fees": (consulting.run_dual_sector_fees, consulting.DUAL_SECTOR_FEES_SQL),
    "fees_by_sector_and_year": (consulting.run_fees_by_sector_and_year,
                                consulting.FEES_BY_SECTOR_AND_YEAR_SQL),
    "fee_corrections_by_company": (consulting.run_fee_corrections_by_company,
                                   consulting.FEE_CORRECTIONS_BY_COMPANY_SQL),
    "company_activity_by_month": (consulting.run_company_activity_by_month,
                                  consulting.COMPANY_ACTIVITY_BY_MONTH_SQL),
    "company_tiers_by_year": (tiers.run_company_tiers_by_year, tiers.COMPANY_TIERS_BY_YEAR_SQL),
    "company_churn_by_year": (clients.run_company_churn_by_year, clients.COMPANY_CHURN_BY_YEAR_SQL),
    "company_invoices": (clients.run_company_invoices, clients.COMPANY_INVOICES_SQL),
    "earned_fees_by_month": (workload.run_earned_fees_by_month, workload.EARNED_FEES_BY_MONTH_SQL),
    "competing_engagements": (workload.run_competing_engagements,
                              workload.COMPETING_ENGAGEMENTS_SQL),
    "orphan_engagements": (quality.run_orphan_engagements, quality.ORPHAN_ENGAGEMENTS_SQL),
}


@pytest.mark.parametrize("name", list(JOBS))
def test_hot_company_gives_exact_results(spark, skewed, split_joins, name):
    job, sql = JOBS[name]
    assert_same(job(spark, skewed), skewed, sql)


def test_hot_company_join_is_split(spark, skewed, split_joins):
    report = consulting.run_fees_by_sector_and_year(spark, skewed)
    report.collect()
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "skew=true" in plan, plan
