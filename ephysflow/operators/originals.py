"""Find originals on the rig computers for files that a session lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ephysflow.functions.paths import glob_regex, last_component
from ephysflow.operators.history import workflow_spans
from ephysflow.operators.intervals import join_spans
from ephysflow.operators.storage import match_expected

FILE_COLUMNS = ("rig", "program", "rel_path", "size", "ctime")


def missing_file_originals(events: DataFrame, expected: DataFrame, files: DataFrame, originals: DataFrame) -> DataFrame:
    """Per session and expected file it lacks, the rig files made during the session that could fill the gap.

    A rig file fits by its name alone, as rigs keep other folders than the
    stores; a sync file still ends in ``.h5`` there.  A folder fits only where a
    folder is expected.  An item without originals stays, with a null file.
    """
    spans = (workflow_spans(events)
             .withColumn("start", F.timestamp_seconds(F.floor(F.unix_micros("start") / 1_000_000))))
    items = expected.select("manifest", "name", "glob", "type").distinct()
    entries = files.where("store = 'npexp'").select("folder", "rel_path", "is_dir").distinct()
    present = match_expected(entries, items).select(F.col("folder").alias("session_id"), "manifest", "name", "glob",
                                                    "type").distinct()
    missing = (spans.select("session_id").crossJoin(items)
               .join(present, ["session_id", "manifest", "name", "glob", "type"], "left_anti")
               .select("session_id", "manifest", "name", "type", glob_regex(last_component("glob")).alias("pattern")))

    made = (join_spans(originals.select(*FILE_COLUMNS, "is_dir").distinct(), "ctime", spans)
            .select("session_id", *FILE_COLUMNS, "is_dir",
                    F.regexp_replace(last_component("rel_path"), r"\.h5\z", ".sync").alias("file_name")))
    fits = ((missing.session_id == made.session_id) & (made.is_dir == (F.col("type") == "dir"))
            & F.expr("file_name RLIKE pattern"))
    return (missing.join(made, fits, "left")
            .select(missing.session_id, "manifest", "name", *FILE_COLUMNS).distinct())
