"""Plan properties: no Python UDFs, scans prune columns, cross joins only on bounded inputs."""

import pytest

from billwise import jobs

from conftest import data_root

QUERIES = [
    "base_invoices",
    "fct_mrr_monthly_by_plan",
    "fct_churn_monthly",
    "dim_customer_ltv",
    "invoices_dispositioned",
    "paid_revenue_bridge",
    "mixed_status_customers",
    "approx_paying_subscriptions",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_udfs(spark, name):
    text = plan_text(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.fct_churn_monthly(spark, str(data_root() / "sf0.001")))
    # The churn mart never needs the loader columns.
    assert "_row_id" not in text and "_loaded_at" not in text


def test_cartesian_products_are_bounded(spark):
    text = plan_text(jobs.fct_mrr_monthly_by_plan(spark, str(data_root() / "sf0.001")))
    assert "CartesianProduct" not in text


def test_approx_distinct_within_five_percent(spark):
    d = str(data_root() / "sf0.01")
    est = {(r.revenue_month, r.plan_name): r.paying_subscriptions_estimate for r in jobs.approx_paying_subscriptions(spark, d).collect()}
    exact = {
        (r.revenue_month, r.plan_name): r.paying_subscriptions
        for r in jobs.fct_mrr_monthly_by_plan(spark, d).collect()
        if r.paying_subscriptions > 0
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
