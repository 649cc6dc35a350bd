"""Physical plans: no Python evaluation, no cartesian products, pruned scans."""

from __future__ import annotations

from growthlens.plans import attribution, kpis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_stays_in_the_jvm(spark, small):
    plan = _plan(attribution.run_lead_detail(spark, small))
    assert "PythonEval" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(kpis.run_revenue_daily(spark, small))
    assert "ReadSchema: struct<payment_id:string,contact_id:string" in plan
    assert "crm_contacts" not in plan and "crm_messages" not in plan
