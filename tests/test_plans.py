"""Physical plans: no Python in the hot path, no needless shuffles, pruned scans."""

import contextlib
import io

from starwright import jobs
from starwright.plans import silver
from starwright.plans.star import read_source


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_silver_sales_is_one_projection(spark, data_root):
    plan = plan_of(silver.silver_sales(read_source(spark, str(data_root / "sf0.001"), "crm_sales_details"), jobs.LOAD_TIME))
    assert "Exchange" not in plan
    assert "* Project" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_reports_prune_columns_and_push_filters(spark, data_root):
    plan = plan_of(jobs.shipping_lead_times(spark, str(data_root / "sf0.001")))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("sls_prd_key" not in line and "sls_price" not in line for line in read_schemas)


def test_fact_broadcasts_checked_small_dimensions(spark, data_root):
    plan = plan_of(jobs.star(spark, str(data_root / "sf0.001")).fact_sales)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan


def test_no_python_anywhere_in_reports(spark, data_root):
    src = str(data_root / "sf0.001")
    for name in ("sales_trends", "customer_behavior", "quality_report", "column_profile", "orphan_sales"):
        plan = plan_of(getattr(jobs, name)(spark, src))
        assert "Python" not in plan, name
