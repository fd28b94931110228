"""Physical plans: filters reach the scan, no job pairs every row with every row."""

from __future__ import annotations

import pytest

from shoprules.operators.access import Principal, visible
from shoprules.plans import access, changes, inventory, reporting
from shoprules.plans.params import first_account_with_role
from shoprules.sources.tables import read_named


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_owner_filter_is_pushed_to_the_parquet_scan(spark, small_dir):
    orders = read_named(spark, small_dir, "orders")
    plan = _plan(visible(orders, "orders", Principal("00000000-0000-4000-8000-000000000002", "user")))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,00000000-0000-4000-8000-000000000002)]" in plan


def test_report_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(reporting.sales_summary_report(spark, small_dir))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,total_amount:decimal(12,2)>" in plan


@pytest.mark.parametrize("job", [reporting.order_details_report, reporting.orders_per_customer_name,
                                 access.audit_access, access.screen_deletions, inventory.admit_requests,
                                 inventory.inventory_position, changes.update_order_quantities])
def test_no_cartesian_products(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [reporting.orders_with_owner, access.owned_rows, access.admin_or_owned_rows,
                                 reporting.user_order_summary])
def test_account_extracts_filter_orders_at_the_scan(spark, small_dir, job):
    account = first_account_with_role(read_named(spark, small_dir, "app_users"), "user")
    plan = _plan(job(spark, small_dir, account))
    scan = [line for line in plan.splitlines() if "store_orders.parquet" in line]
    assert scan and all(f"EqualTo(user_id,{account})" in line for line in scan)
