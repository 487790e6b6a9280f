"""Physical plans: dimension joins broadcast, no Python in the hot path, filters reach the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from alertlens import jobs
from alertlens.operators.summaries import filter_date_range


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_district_report_plan(spark, sf001):
    plan = plan_text(jobs.district_report(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert ("ReadSchema: struct<file_id:bigint,date_evenement:string,cercle_accueil:string,"
            "effectifs_menages:string>") in plan


def test_stored_alerts_take_pushed_date_filters(spark, sf001, tmp_path):
    stored = jobs.clean_alerts(spark, sf001, out=str(tmp_path / "clean"))
    plan = plan_text(filter_date_range(stored, "event_date", "2019-01-01", "2019-12-31"))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date,2019-01-01)" in plan


def test_monitoring_plans_stay_in_the_jvm(spark, sf001):
    for name in ("snapshot_diff", "repeated_lines", "feed_status", "latest_alert_versions", "suggest_aliases",
                 "alias_checks", "household_quantiles", "approx_distinct_places"):
        plan = plan_text(getattr(jobs, name)(spark, sf001))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name


def test_stored_report_pushes_the_range_into_the_scan(spark, sf001, tmp_path):
    jobs.clean_alerts(spark, sf001, out=str(tmp_path / "clean"))
    df = jobs.stored_district_report(spark, sf001, "2019-01-01", "2019-12-31", stored=str(tmp_path / "clean"))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(event_date,2019-01-01)" in plan and "LessThanOrEqual(event_date,2019-12-31)" in plan
    same = jobs.district_report(spark, sf001, "2019-01-01", "2019-12-31")
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, same.collect()))
