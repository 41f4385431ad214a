"""Copies from the rigs, and the registry beside saved config documents."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from ephysflow.operators.rig_copies import RIG_COPY_PLAN_SQL, rig_copy_plan, store_name
from ephysflow.plans import outputs, storage
from oracle import assert_same, data_root, duckdb_frame

S = "DRpilot_500001_20240102"


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_copy_plan_matches_sql(spark, sf):
    assert_same(storage.rig_copy_plan(spark, data_root(sf)), duckdb_frame(data_root(sf), RIG_COPY_PLAN_SQL))


def test_copy_plan_of_one_session(spark, tmp_path):
    def at(hour: int) -> datetime:
        return datetime(2024, 1, 2, hour, tzinfo=timezone.utc)

    events = spark.createDataFrame(
        [(S, "workflow_start_time", at(9)), (S, "workflow_complete_time", at(11)), ("open", "workflow_start_time", at(9))],
        "session_id string, event string, ts timestamp")
    made = [("r1", "Camera", f"{S}/x", at(1), 1), ("r1", "Sync", "d/a.h5", at(9), 5), ("r1", "Sync", "d/a.h5", at(9), 5),
            ("r1", "Sync", "b.h5", at(11), 6), ("r1", "Camera", "Eye_1.mp4", at(10), 7), ("r1", "Camera", "notes", at(10), 8),
            ("r1", "Recorder", "c.dat", at(10), 9), ("r2", "Camera", "Face_1.mp4", at(10), 7), ("r1", "Camera", "late", at(12), 1)]
    originals = spark.createDataFrame([(*row, False) for row in made],
                                      "rig string, program string, rel_path string, ctime timestamp, size long, is_dir boolean")
    store = spark.createDataFrame([("npexp", S, f"{S}.sync", 5, False), ("archive", S, "notes", 8, False),
                                   ("npexp", S, "notes", 0, True)],
                                  "store string, folder string, rel_path string, size long, is_dir boolean")
    plan = rig_copy_plan(events, originals, store)
    assert {tuple(r)[3:] for r in plan.collect()} == {
        ("d/a.h5", f"{S}.sync", "keep", True), ("b.h5", f"{S}.sync", "overwrite", True),
        ("Eye_1.mp4", f"{S}.eye.mp4", "copy", False), ("notes", "notes", "copy", False)}
    assert plan.count() == 4
    outputs.write_table(plan, f"{tmp_path}/plan")
    assert spark.read.parquet(f"{tmp_path}/plan").count() == 4


@pytest.mark.parametrize("name,wanted", [
    ("x.h5", "s.sync"), ("BEH.1.json", "s.behavior.json"), ("behavior.mp4", "behavior.mp4"), ("Face.png", "Face.png"),
    ("1_post_stimulus_surface_image_left.a.png", "s_surface-image5-left.png"), ("brain_surface_image_right", "s_surface-image2-right"),
    ("Eye_brain_surface_image_left.json", "s.eye.json"), ("motor.csv", "motor.csv")])
def test_names_on_the_store(spark, name, wanted):
    assert spark.range(1).select(store_name(F.lit(name), F.lit("s"))).first()[0] == wanted
