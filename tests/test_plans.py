"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

from gridlens.plans import catalog as C


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_focus_filter_and_pruning_reach_the_scan(spark, small):
    plan = _plan(C.monthly_means(spark, small))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,Valmora)]" in plan
    assert "Zone_Name" not in plan and "Data_source" not in plan


def test_time_window_is_pushed_as_a_range(spark, small):
    plan = _plan(C.yearly_stats_window(spark, small))
    assert "GreaterThanOrEqual(Datetime__UTC_" in plan and "LessThan(Datetime__UTC_" in plan


def test_global_top_k_is_take_ordered(spark, small):
    assert "TakeOrderedAndProject" in _plan(C.top_months_all_countries(spark, small))


def test_per_group_top_k_limits_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in _plan(C.lowest_carbon_hours(spark, small))


def test_aggregates_combine_before_the_shuffle(spark, small):
    plan = _plan(C.yearly_stats(spark, small))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan


def test_no_python_in_query_plans(spark, small):
    for query in (C.yearly_stats, C.normalize_csv, C.extremes_by_country, C.duplicate_readings_report, C.landing_audit):
        plan = _plan(query(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_duplicates_report_collapses_copies_before_shuffling(spark, small):
    plan = _plan(C.duplicate_readings_report(spark, small))
    lines = [line.strip() for line in plan.splitlines()]
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 3
    # Below the first shuffle of raw rows sits a partial aggregate on all columns.
    assert "HashAggregate" in lines[exchanges[-1] + 1]
