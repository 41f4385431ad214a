"""Run one job over a folder of lab tables and write its result as Parquet.

    python -m ephysflow spikes.trial_psth /data/lab /data/out/trial_psth
    spark-submit --py-files ephysflow.zip ephysflow/__main__.py storage.tiering_plan /data/lab /data/out/tiering

The job is named ``<family>.<job>`` after the modules of :mod:`ephysflow.plans`
(``spikes``, ``catalog``, ``storage``, ``stimuli``, ``history``, ``rig``,
``streams``).  Output steps that write several tables or text files at once
run as ``outputs.<step>`` (for example ``outputs.run_spike_ingest``): every
step of :mod:`ephysflow.plans.outputs` taking ``(spark, root, out)``, with
its other parameters at their defaults.  The session comes from
:func:`ephysflow.session.build_session`, so settings given to
``spark-submit`` (master, ``spark.checkpoint.dir``, shuffle partitions) apply.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

FAMILIES = ("spikes", "catalog", "storage", "stimuli", "history", "rig", "streams")


def find_step(name: str):
    """The output step for ``outputs.<step>``: a function of ``(spark, root, out)``."""
    from ephysflow.plans import outputs

    step = name.partition(".")[2]
    fn = getattr(outputs, step, None)
    params = list(inspect.signature(fn).parameters.values()) if inspect.isfunction(fn) else []
    takes = [p.name for p in params[:3]] == ["spark", "root", "out"] and all(
        p.default is not inspect.Parameter.empty for p in params[3:])
    if step.startswith("_") or not takes:
        raise ValueError(f"unknown output step {name!r}")
    return fn


def find_job(name: str):
    """The job function for ``<family>.<job>``, or a ValueError naming the choices."""
    family, _, job = name.partition(".")
    if family not in FAMILIES:
        raise ValueError(f"unknown family {family!r}; choose one of {', '.join(FAMILIES)}")
    module = importlib.import_module(f"ephysflow.plans.{family}")
    jobs = {n: f for n, f in inspect.getmembers(module, inspect.isfunction)
            if not n.startswith("_") and f.__module__ == module.__name__}
    if job not in jobs:
        raise ValueError(f"unknown job {name!r}; {family} has {', '.join(sorted(jobs))}")
    return jobs[job]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ephysflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<family>.<job>, for example spikes.trial_psth")
    parser.add_argument("root", help="folder holding the <table>.parquet files")
    parser.add_argument("out", help="folder to write the result to (replaced)")
    parser.add_argument("--partition-by", action="append", default=None,
                        help="partition the written table by this column (repeatable)")
    args = parser.parse_args(argv)
    is_step = args.job.startswith("outputs.")
    try:
        job = find_step(args.job) if is_step else find_job(args.job)
    except ValueError as exc:
        parser.error(str(exc))

    from ephysflow.plans.outputs import write_table
    from ephysflow.session import build_session

    spark = build_session(app=f"ephysflow {args.job}")
    if is_step:
        job(spark, args.root, args.out)
    else:
        write_table(job(spark, args.root), args.out, args.partition_by)


if __name__ == "__main__":
    main(sys.argv[1:])
