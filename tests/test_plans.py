"""Physical plans: range joins stay equi-joins, filters and columns reach the scan."""

from __future__ import annotations

from ephysflow.plans import history, spikes
from oracle import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_joins_avoid_nested_loops(spark):
    root = data_root("sf0.01")
    for df in (spikes.align_spikes(spark, root), spikes.opto_raster(spark, root),
               spikes.opto_psth(spark, root), spikes.psth_by_condition(spark, root),
               spikes.opto_tagged_units(spark, root), spikes.opto_first_spike_latency(spark, root),
               history.files_created_between(spark, root)):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_window_filter_pushed_to_scan(spark):
    plan = _plan(spikes.extract_times(spark, data_root("sf0.01")))
    assert "PushedFilters: [IsNotNull(spike_time), GreaterThanOrEqual(spike_time,1000.0)" in plan
    assert "ReadSchema: struct<session_id:string,unit_name:string,spike_time:double>" in plan


def test_population_histogram_scans_spikes_once(spark):
    plan = _plan(spikes.spike_histogram(spark, data_root("sf0.01")))
    assert plan.count("spike_events.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_double_units_compare_spikes_without_joining_them(spark):
    plan = _plan(spikes.duplicate_units(spark, data_root("sf0.01")))
    assert plan.count("spike_events.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_opto_trials_meet_spikes_by_probe(spark):
    plan = _plan(spikes.opto_psth(spark, data_root("sf0.01")))
    joins = [line for line in plan.splitlines() if "Join" in line and "bucket" in line]
    assert joins and all("letter" in line for line in joins)


def test_small_sides_are_left_to_spark_to_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(spikes.spike_ingest(spark, data_root("sf0.01")))
