"""Rig-side naming and script parameters.

* :func:`canonical_name` - the names raw rig files get when copied into a
  session folder for upload (sync file, camera videos, motor log, surface
  images).
* :func:`stage_day` - the ephys day read from a training-stage name.
* :func:`script_params` - the per-script parameter overlay each workflow
  applies on top of the mouse's stage parameters.
* :func:`session_script_params` - the full parameters: the mouse's training
  stage beneath the workflow's changes.
* :func:`ephys_scripts` - sessions of nested subject records whose stimulus
  script is an ephys script.

All are column expressions or narrow transformations; nothing shuffles
except the distinct session list of :func:`script_params`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ephysflow.functions.json import json_members, members, members_of, only, overlaid
from ephysflow.functions.names import trimmed
from ephysflow.functions.paths import is_top_level

# Surface-image labels written by the rig cameras, and the suffix each image
# gets in the session folder.
SURFACE_IMAGE_LABELS = {
    "pre_experiment_surface_image_left": "_surface-image1-left",
    "pre_experiment_surface_image_right": "_surface-image1-right",
    "brain_surface_image_left": "_surface-image2-left",
    "brain_surface_image_right": "_surface-image2-right",
    "pre_insertion_surface_image_left": "_surface-image3-left",
    "pre_insertion_surface_image_right": "_surface-image3-right",
    "post_insertion_surface_image_left": "_surface-image4-left",
    "post_insertion_surface_image_right": "_surface-image4-right",
    "post_stimulus_surface_image_left": "_surface-image5-left",
    "post_stimulus_surface_image_right": "_surface-image5-right",
    "post_experiment_surface_image_left": "_surface-image6-left",
    "post_experiment_surface_image_right": "_surface-image6-right",
}
# Camera name prefixes and the label each becomes.
CAMERA_LABELS = {"Behavior": "behavior", "Eye": "eye", "Face": "face",
                 "BEH": "behavior", "EYE": "eye", "FACE": "face"}
# Scripts each workflow runs; habituation runs no optotagging.
WORKFLOW_SCRIPTS = {"hab": ("mapping", "behavior", "replay")}
DEFAULT_SCRIPTS = ("mapping", "behavior", "replay", "optotagging")
DEFAULT_OPTO_LEVELS = (1.0, 1.2, 1.3)
PRETEST_DURATION_MIN = 1


def _suffix(name: Column) -> Column:
    return F.regexp_extract(name, r"(?s)(\.[^.]*)\z", 1)


def canonical_name(files: DataFrame) -> DataFrame:
    """Raw top-level rig files mapped to their canonical upload names; first rule wins.

    Rules: ``.h5`` becomes ``<folder>.sync``; camera ``.json``/``.mp4`` files
    become ``<folder>.<camera>.<ext>``; motor logs become
    ``<folder>.motor-locs.csv``; surface images named by a camera label get
    the numbered surface-image suffix.  Other files keep their name (rule null).
    """
    ents = (files.where(~F.col("is_dir") & is_top_level("rel_path"))
            .select("store", "folder", "rel_path").distinct())
    name, folder = F.col("rel_path"), F.col("folder")
    sfx = _suffix(name)
    camera_file = sfx.isin(".json", ".mp4")
    cam = None
    for prefix, label in CAMERA_LABELS.items():
        test = camera_file & name.startswith(prefix)
        target = F.concat(folder, F.lit(f".{label}"), sfx)
        cam = F.when(test, target) if cam is None else cam.when(test, target)
    surf = None
    for raw, label in SURFACE_IMAGE_LABELS.items():
        test = name.contains(raw)
        target = F.concat(folder, F.lit(label), sfx)
        surf = F.when(test, target) if surf is None else surf.when(test, target)
    motor = F.lower(name).contains("motor") & name.endswith(".csv")
    sync = name.endswith(".h5")
    new = (F.when(sync, F.concat(folder, F.lit(".sync")))
           .otherwise(F.coalesce(cam, F.when(motor, F.concat(folder, F.lit(".motor-locs.csv"))), surf)))
    rule = (F.when(sync, "sync").when(cam.isNotNull(), "camera").when(motor, "motor_log")
            .when(surf.isNotNull(), "surface_image"))
    return ents.select("store", "folder", "rel_path", F.coalesce(new, name).alias("canonical_name"),
                       rule.alias("rule"))


def stage_day(stage_name: str | Column) -> Column:
    """The single digit after ``day_`` in a stage name (``ephys_day_12`` gives 1).

    Returns a struct of ``day`` (int, null when absent) and ``error`` (a
    message when the name holds no day, else null).
    """
    col = F.col(stage_name) if isinstance(stage_name, str) else stage_name
    digit = F.regexp_extract(F.lower(col), r"day_([0-9])", 1)
    found = digit != ""
    return F.struct(F.when(found, digit.cast("int")).alias("day"),
                    F.when(~found | col.isNull(), F.concat(F.lit("no ephys day in stage name: "),
                                                           F.coalesce(col, F.lit("null")))).alias("error"))


def scripts_of(workflow: Column) -> Column:
    """The scripts that a workflow runs."""
    return F.when(workflow == "hab", F.array(*map(F.lit, WORKFLOW_SCRIPTS["hab"]))).otherwise(
        F.array(*map(F.lit, DEFAULT_SCRIPTS)))


def session_script_params(mice: DataFrame, events: DataFrame) -> DataFrame:
    """The full parameters of each script, per mouse and workflow it ran, as JSON.

    A script starts from the mouse's training stage: behavior and replay from
    all of its parameters, mapping and optotagging from their own part.  The
    workflow's changes come on top.  Keys that the stage lacks stay absent, and
    its nulls stay null.  Mice without a valid JSON object of stage parameters
    are left out.
    """
    stage, script, pretest = F.col("stage"), F.col("script"), F.col("workflow") == "pretest"
    mapping, opto, task = script == "mapping", script == "optotagging", script.isin("behavior", "replay")

    def part(key: str) -> Column:
        return members_of(F.try_element_at(stage, F.lit(key)))

    levels = members(level_list=F.array(*map(F.lit, DEFAULT_OPTO_LEVELS)))
    below = (F.when(mapping, overlaid(only(part("mapping"), "gabor_path", "flash_path"), only(stage, "max_mapping_duration_min")))
             .when(opto, overlaid(levels, F.coalesce(part("opto_params"), only(stage)))).otherwise(stage))
    above = members(
        mouseID=F.col("subject"), mouse_id=F.col("subject"),
        task=F.when(~opto, F.struct(F.lit("replay").alias("id"), script.alias("sub_id"))),
        regimen=F.when(mapping, F.col("regimen_name")), stage=F.when(mapping, F.col("stage_name")),
        max_task_duration_min=F.when(pretest & task, F.lit(PRETEST_DURATION_MIN)),
        max_mapping_duration_min=F.when(pretest & mapping, F.lit(PRETEST_DURATION_MIN)),
        operation_mode=F.when(pretest & opto, F.lit("pretest")))
    runs = events.select(trimmed("subject").alias("subject"), "workflow").distinct()
    return (mice.select("subject", "regimen_name", "stage_name", json_members(F.col("stage_params")).alias("stage"))
            .where("stage is not null").join(runs, "subject")
            .withColumn("script", F.explode(scripts_of(F.col("workflow"))))
            .select("subject", "workflow", "script", F.to_json(overlaid(below, above)).alias("params_json")))


def script_params(sessions: DataFrame) -> DataFrame:
    """Per session and script, the parameter overlay of its workflow as JSON.

    ``sessions`` holds ``subject``, ``session_id`` and ``workflow``.  Pretests
    cap behavior, its replay and mapping at one minute and run optotagging in pretest
    mode; optotagging gets default levels; habituation has no optotagging.
    """
    wf = F.col("workflow")
    x = sessions.select("subject", "session_id", "workflow", F.explode(scripts_of(wf)).alias("script"))
    pretest = wf == "pretest"
    s = F.col("script")
    task = F.when(s.isin("behavior", "replay", "mapping"),
                  F.struct(F.lit("replay").alias("id"), s.alias("sub_id")))
    params = F.struct(
        F.col("subject").alias("mouseID"),
        task.alias("task"),
        F.when(s.isin("behavior", "replay") & pretest, F.lit(PRETEST_DURATION_MIN)).alias("max_task_duration_min"),
        F.when((s == "mapping") & pretest, F.lit(PRETEST_DURATION_MIN)).alias("max_mapping_duration_min"),
        F.when(s == "optotagging", F.array(*[F.lit(v) for v in DEFAULT_OPTO_LEVELS])).alias("level_list"),
        F.when((s == "optotagging") & pretest, F.lit("pretest")).alias("operation_mode"))
    return x.select("subject", "session_id", "workflow", "script", F.to_json(params).alias("params_json"))


def ephys_scripts(subjects: DataFrame, prefix: str = "EPHYS_") -> DataFrame:
    """Sessions of nested subject records whose stimulus script name starts with ``prefix``.

    ``subjects`` holds ``subject`` and ``sessions`` (array of structs with
    ``session_id`` and ``stimulus_name``); matching sessions are filtered in
    the array, then flattened with ``inline``.
    """
    kept = F.filter("sessions", lambda x: x.stimulus_name.startswith(prefix))
    return (subjects.select("subject", F.inline(kept))
            .select("subject", "session_id", "stimulus_name"))
