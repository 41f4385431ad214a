"""Plan which files of finished sessions to copy from the rig computers to the working store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ephysflow.functions.paths import last_component
from ephysflow.operators.history import recorded_spans
from ephysflow.operators.intervals import join_spans
from ephysflow.operators.rig import CAMERA_LABELS, SURFACE_IMAGE_LABELS

# Ephys recordings are too large for this copy and take a way of their own.
LEFT_OUT = "Recorder"


def session_rigs(sessions: DataFrame, files: DataFrame) -> DataFrame:
    """The rigs of each session: those with an entry whose path starts with the session's id."""
    lengths = sessions.agg(F.collect_set(F.length("session_id")).alias("lengths")).scalar()
    begins = (files.select("rig", "rel_path", F.explode(lengths).alias("length"))
              .select("rig", F.left("rel_path", "length").alias("session_id")).distinct())
    return begins.join(sessions.select("session_id"), "session_id", "left_semi")


def store_name(name: Column, session: Column) -> Column:
    """The name a rig file gets in the session's folder; other files keep theirs."""
    def labelled(labels: dict[str, str], fits) -> Column:
        return F.coalesce(*(F.when(fits(F.lit(found)), F.lit(label)) for found, label in labels.items()))

    ending = F.regexp_extract(name, r"(?s)(\.[^.]*)\z", 1)
    camera = F.when(ending.isin(".mp4", ".json"), labelled(CAMERA_LABELS, name.startswith))
    return F.coalesce(F.when(ending == ".h5", F.concat(session, F.lit(".sync"))),
                      F.concat(session, F.lit("."), camera, ending),
                      F.concat(session, labelled(SURFACE_IMAGE_LABELS, name.contains), ending), name)


def rig_copy_plan(events: DataFrame, originals: DataFrame, files: DataFrame) -> DataFrame:
    """Each file made on a session's rigs while it ran: its new name, and what to do with it.

    ``copy`` if the working store lacks the file, ``keep`` if it has one of the
    same size, else ``overwrite``.  ``clash`` marks files of one session that
    would get the same name.  Sessions without a start or an end have no rows.
    """
    spans = recorded_spans(events).where("start is not null and end is not null")
    spans = spans.join(session_rigs(spans, originals), "session_id")
    made = (originals.where(~F.col("is_dir") & (F.col("program") != LEFT_OUT))
            .select("rig", "program", "rel_path", "size", "ctime").distinct())
    named = (join_spans(made, "ctime", spans, also_on=("rig",))
             .withColumn("destination", store_name(last_component("rel_path"), F.col("session_id"))))
    clash = F.count("*").over(Window.partitionBy("session_id", "destination")) > 1
    there = (files.where("store = 'npexp' and not is_dir")
             .groupBy(F.col("folder").alias("session_id"), F.col("rel_path").alias("destination"))
             .agg(F.max("size").alias("size_there")))
    action = (F.when(F.col("size_there").isNull(), "copy").when(F.col("size_there") == F.col("size"), "keep")
              .otherwise("overwrite"))
    return (named.withColumn("clash", clash).join(there, ["session_id", "destination"], "left")
            .select("session_id", "rig", "program", "rel_path", "destination", action.alias("action"), "clash"))


# The same plan as one DuckDB statement over the raw tables.
RIG_COPY_PLAN_SQL = r"""
WITH s AS (SELECT session_id, min(ts) FILTER (WHERE event = 'workflow_start_time') AS a,
                  max(ts) FILTER (WHERE event = 'workflow_complete_time') AS b
           FROM rig_events WHERE session_id IS NOT NULL GROUP BY session_id),
f AS (SELECT DISTINCT session_id, rig, program, rel_path, size, regexp_extract(rel_path, '[^/]*$') AS name
      FROM s JOIN rig_files ON ctime BETWEEN a AND b
      WHERE NOT is_dir AND program <> 'Recorder'
        AND (session_id, rig) IN (SELECT (t.session_id, r.rig) FROM s t JOIN rig_files r ON starts_with(r.rel_path, t.session_id))),
i AS (SELECT *, regexp_extract(name, '(pre_experiment|brain|pre_insertion|post_insertion|post_stimulus|post_experiment)_surface_image_(left|right)', ['phase', 'side']) AS image,
             regexp_extract(name, '^(Behavior|BEH|Eye|EYE|Face|FACE).*(\.mp4|\.json)$', ['camera', 'ending']) AS video FROM f),
d AS (SELECT *, CASE
        WHEN name LIKE '%.h5' THEN session_id || '.sync'
        WHEN video.camera <> '' THEN session_id || '.' || CASE lower(video.camera[1]) WHEN 'b' THEN 'behavior' WHEN 'e' THEN 'eye' ELSE 'face' END || video.ending
        WHEN image.phase <> '' THEN session_id || '_surface-image' || list_position(
            ['pre_experiment', 'brain', 'pre_insertion', 'post_insertion', 'post_stimulus', 'post_experiment'], image.phase)
            || '-' || image.side || regexp_extract(name, '\.[^.]*$')
        ELSE name END AS destination FROM i),
n AS (SELECT folder, rel_path, max(size) AS size FROM file_inventory WHERE store = 'npexp' AND NOT is_dir GROUP BY ALL)
SELECT session_id, rig, program, d.rel_path, destination,
       CASE WHEN n.size IS NULL THEN 'copy' WHEN n.size = d.size THEN 'keep' ELSE 'overwrite' END AS action,
       count(*) OVER (PARTITION BY session_id, destination) > 1 AS clash
FROM d LEFT JOIN n ON n.folder = session_id AND n.rel_path = destination
"""
