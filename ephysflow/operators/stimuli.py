"""Stimulus timelines: stimulus descriptions expanded into sweep and frame tables.

A stimulus is shown from ``start`` to ``end`` seconds (its first display
interval) at ``fps`` frames per second; each sweep lasts ``frame_length``
seconds and the whole display repeats ``runs`` times.  With
``N = int((end - start) * fps)`` frames per run and ``k = int(fps * frame_length)``
frames per sweep, sweeps start every ``k`` frames below ``N`` in each run.

Everything is built with ``sequence``/``transform`` on the stimulus row, so a
stimulus expands inside one task without any shuffle; the sweep table is the
only exploded output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_params(stim: DataFrame) -> DataFrame:
    first = F.try_element_at(F.col("display_sequence"), F.lit(1))
    start = F.try_element_at(first, F.lit(1))
    end = F.try_element_at(first, F.lit(-1))
    n = ((end - start) * F.col("fps")).cast("long")
    k = (F.col("fps") * F.col("frame_length")).cast("long")
    s = (start * F.col("fps")).cast("long")
    out = stim.withColumn("p_start", start).withColumn("p_n", n).withColumn("p_k", k).withColumn("p_s", s)
    ok = (F.col("p_k") > 0) & (F.col("p_n") > 0)
    per_run = F.when(ok, F.floor((F.col("p_n") + F.col("p_k") - 1) / F.col("p_k"))).otherwise(F.lit(0)).cast("long")
    out = out.withColumn("p_c", per_run)
    out = out.withColumn("p_total", F.col("p_c") * F.greatest(F.col("runs").cast("long"), F.lit(0)))
    cycle = F.when(F.col("p_k") > 0, F.col("p_n") / F.col("p_k"))
    return out.withColumn("p_cycle", cycle)


def _sweep_start(s: Column) -> Column:
    return F.col("p_n") * F.floor(s / F.col("p_c")) + (s % F.col("p_c")) * F.col("p_k")


def _sweep_order(s: Column) -> Column:
    return (s % F.col("p_cycle")).cast("long")


def _sweeps(total: str = "p_total") -> Column:
    return F.when(F.col(total) > 0, F.sequence(F.lit(0).cast("long"), F.col(total) - 1)) \
        .otherwise(F.array().cast("array<long>"))


def stimulus_sweep_table(stim: DataFrame) -> DataFrame:
    """One row per displayed sweep: run, start and stop frame and sweep order."""
    p = _with_params(stim)
    x = p.select("session_id", "stim_idx", "p_n", "p_k", "p_c", "p_cycle", F.explode(_sweeps()).alias("sweep"))
    return x.select("session_id", "stim_idx", "sweep",
                    F.floor(F.col("sweep") / F.col("p_c")).cast("int").alias("run"),
                    _sweep_start(F.col("sweep")).cast("long").alias("start_frame"),
                    (_sweep_start(F.col("sweep")) + 1).cast("long").alias("stop_frame"),
                    _sweep_order(F.col("sweep")).alias("sweep_order"))


# Nesting of the grating sweep grid, outermost first: position, temporal
# frequency, spatial frequency, orientation, contrast.
GRATING_NESTING = ("pos", "tf", "sf", "ori", "contrast")


def grating_orientations(step: Column) -> Column:
    """Orientations ``0, step, ...`` below ``360 - step`` (degrees); empty when ``step <= 0``.

    The upper bound leaves out the last orientation before a full turn (a
    step of 60 gives 0..240), as the rig's grating form builds it.
    """
    hi = F.lit(360) - step
    return F.when((step > 0) & (hi > 0), F.sequence(F.lit(0), hi - 1, step)) \
        .otherwise(F.array().cast("array<int>"))


def sweep_grid(params: DataFrame) -> DataFrame:
    """Every grating sweep of every stimulus: the product of its parameter lists, per run.

    ``params`` holds one row per stimulus: ``stim_id``, ``pos``, ``tf``,
    ``sf`` and ``contrast`` as arrays (a list of values to sweep), the
    orientation step ``ori_step`` in degrees, and ``runs``.  Output: one row
    per (stimulus, run, sweep) with the parameter values; ``sweep`` numbers
    the product within a run, nested as :data:`GRATING_NESTING`.  The grid
    is generated with chained ``posexplode`` inside the task holding the
    stimulus row; its size is the product of the list lengths times runs.
    """
    p = params.withColumn("ori", grating_orientations(F.col("ori_step").cast("int")))
    sizes = {name: F.size(name) for name in GRATING_NESTING}
    runs = F.col("runs").cast("int")
    run_ids = F.when(runs > 0, F.sequence(F.lit(0), runs - 1)).otherwise(F.array().cast("array<int>"))
    out = p.select("stim_id", *GRATING_NESTING, F.explode(run_ids).alias("run"))
    for name in GRATING_NESTING:
        out = out.select("*", F.posexplode(name).alias(f"{name}_i", f"{name}_v"))
    sweep = F.lit(0).cast("long")
    for name in GRATING_NESTING:
        sweep = sweep * sizes[name] + F.col(f"{name}_i")
    return out.select("stim_id", "run", sweep.alias("sweep"),
                      *[F.col(f"{n}_v").alias(n) for n in GRATING_NESTING])


def _frame_list() -> Column:
    blanks = F.array_repeat(F.lit(-1).cast("long"), F.greatest(F.col("p_s"), F.lit(0)).cast("int"))
    m = F.when(F.col("p_k") > 0, (F.col("p_n") / F.col("p_k")).cast("long")).otherwise(F.lit(0))
    held = F.when(m > 0, F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), m - 1),
                                                lambda i: F.array_repeat(i, F.col("p_k").cast("int"))))) \
        .otherwise(F.array().cast("array<long>"))
    return F.concat(blanks, held)


def stimulus_frame_list(stim: DataFrame) -> DataFrame:
    """Per stimulus, the per-frame list: -1 before display, then each sweep's order held k frames."""
    p = _with_params(stim)
    fl = _frame_list()
    return p.select("session_id", "stim_idx", F.size(fl).cast("long").alias("length"), fl.alias("frame_list"))


def verify_stimuli(stim: DataFrame) -> DataFrame:
    """Stored sweep frames, sweep order and frame list compared with the rebuilt ones."""
    p = _with_params(stim)
    frames = F.transform(_sweeps(), lambda s: F.array(_sweep_start(s).cast("long"), (_sweep_start(s) + 1).cast("long")))
    order = F.transform(_sweeps(), lambda s: _sweep_order(s))

    def same(stored: str, rebuilt: Column) -> Column:
        return F.when(F.col(stored).isNotNull(), F.coalesce(F.col(stored) == rebuilt, F.lit(False)))

    out = p.select("session_id", "stim_idx",
                   same("sweep_frames", frames).alias("sweep_frames_ok"),
                   same("sweep_order", order).alias("sweep_order_ok"),
                   same("frame_list", _frame_list()).alias("frame_list_ok"))
    ok = (F.coalesce(F.col("sweep_frames_ok"), F.lit(False)) & F.coalesce(F.col("sweep_order_ok"), F.lit(False))
          & F.coalesce(F.col("frame_list_ok"), F.lit(False)))
    return out.withColumn("ok", ok)


def stimulus_intervals(stim: DataFrame) -> DataFrame:
    """One row per display interval with the stimulus's frame rate and run count."""
    x = stim.select("session_id", "stim_idx", "fps", "runs",
                    F.posexplode("display_sequence").alias("interval", "iv"))
    return x.select("session_id", "stim_idx", F.col("interval").cast("int").alias("interval"),
                    F.try_element_at("iv", F.lit(1)).alias("start"), F.try_element_at("iv", F.lit(-1)).alias("end"),
                    "fps", "runs")


def stimulus_epochs(stim: DataFrame) -> DataFrame:
    """A session's stimuli laid end to end: first frame, frame count and name of each."""
    w = (Window.partitionBy("session_id").orderBy("stim_idx")
         .rowsBetween(Window.unboundedPreceding, -1))
    base = F.substring_index("stim_path", "/", -1)
    name = F.regexp_replace(base, r"\.[^.]*\z", "")
    return stim.select("session_id", "stim_idx", name.alias("name"),
                       F.coalesce(F.sum("total_frames").over(w), F.lit(0)).cast("long").alias("first_frame"),
                       F.col("total_frames").cast("long").alias("n_frames"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each job returns.

_PARAMS_SQL = """
p0 AS (SELECT *, display_sequence[1][1] AS p_start, display_sequence[1][-1] AS p_end FROM stim_blocks),
p1 AS (SELECT *, CAST(trunc((p_end - p_start) * fps) AS BIGINT) AS n, CAST(trunc(fps * frame_length) AS BIGINT) AS k,
              CAST(trunc(p_start * fps) AS BIGINT) AS s FROM p0),
p AS (SELECT *, CASE WHEN k > 0 AND n > 0 THEN (n + k - 1) // k ELSE 0 END AS c FROM p1)"""

STIMULUS_SWEEP_TABLE_SQL = f"""
WITH {_PARAMS_SQL},
x AS (SELECT session_id, stim_idx, n, k, c, unnest(range(0, c * greatest(runs, 0))) AS sweep FROM p)
SELECT session_id, stim_idx, sweep, CAST(sweep // c AS INTEGER) AS run, n * (sweep // c) + (sweep % c) * k AS start_frame,
       n * (sweep // c) + (sweep % c) * k + 1 AS stop_frame, CAST(trunc(fmod(sweep, n / k)) AS BIGINT) AS sweep_order
FROM x
"""

STIMULUS_FRAME_LIST_SQL = f"""
WITH {_PARAMS_SQL},
f AS (SELECT session_id, stim_idx,
             list_concat(list_transform(range(greatest(s, 0)), lambda x: CAST(-1 AS BIGINT)),
                         CASE WHEN k > 0 AND CAST(trunc(n / k) AS BIGINT) > 0
                              THEN flatten(list_transform(range(CAST(trunc(n / k) AS BIGINT)),
                                                          lambda i: list_transform(range(k), lambda j: i)))
                              ELSE [] END) AS frame_list FROM p)
SELECT session_id, stim_idx, len(frame_list) AS length, frame_list FROM f
"""

STIMULUS_INTERVALS_SQL = """
WITH x AS (SELECT session_id, stim_idx, fps, runs, unnest(display_sequence) AS iv,
                  unnest(range(len(display_sequence))) AS interval FROM stim_blocks)
SELECT session_id, stim_idx, CAST(interval AS INTEGER) AS interval, iv[1] AS start, iv[-1] AS "end", fps, runs FROM x
"""

STIMULUS_EPOCHS_SQL = """
SELECT session_id, stim_idx, regexp_replace(regexp_extract(stim_path, '[^/]*$'), '\\.[^.]*$', '') AS name,
       coalesce(sum(total_frames) OVER (PARTITION BY session_id ORDER BY stim_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_frame,
       total_frames AS n_frames
FROM stim_blocks
"""

_REBUILT_SQL = """
r AS (SELECT session_id, stim_idx, sweep_frames, sweep_order, frame_list,
             list_transform(range(c * greatest(runs, 0)), lambda s: [n * (s // c) + (s % c) * k, n * (s // c) + (s % c) * k + 1]) AS rf,
             list_transform(range(c * greatest(runs, 0)), lambda s: CAST(trunc(fmod(s, n / k)) AS BIGINT)) AS ro,
             list_concat(list_transform(range(greatest(s, 0)), lambda x: CAST(-1 AS BIGINT)),
                         CASE WHEN k > 0 AND CAST(trunc(n / k) AS BIGINT) > 0
                              THEN flatten(list_transform(range(CAST(trunc(n / k) AS BIGINT)),
                                                          lambda i: list_transform(range(k), lambda j: i)))
                              ELSE [] END) AS rl
      FROM p)"""

VERIFY_STIMULI_SQL = f"""
WITH {_PARAMS_SQL}, {_REBUILT_SQL},
f AS (SELECT session_id, stim_idx,
             CASE WHEN sweep_frames IS NOT NULL THEN coalesce(sweep_frames = rf, false) END AS sweep_frames_ok,
             CASE WHEN sweep_order IS NOT NULL THEN coalesce(sweep_order = ro, false) END AS sweep_order_ok,
             CASE WHEN frame_list IS NOT NULL THEN coalesce(frame_list = rl, false) END AS frame_list_ok
      FROM r)
SELECT *, coalesce(sweep_frames_ok, false) AND coalesce(sweep_order_ok, false) AND coalesce(frame_list_ok, false) AS ok FROM f
"""
