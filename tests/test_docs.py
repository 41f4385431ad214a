"""Every job is documented: a docstring, and a line in the README's job list."""

from __future__ import annotations

import importlib
import inspect
import os

FAMILIES = ("spikes", "catalog", "storage", "stimuli", "history", "rig", "streams")
README = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")


def _jobs():
    for family in FAMILIES:
        module = importlib.import_module(f"ephysflow.plans.{family}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                yield family, name, fn


def test_every_job_has_a_docstring():
    missing = [f"{family}.{name}" for family, name, fn in _jobs() if not inspect.getdoc(fn)]
    assert missing == []


def test_every_job_is_listed_in_the_readme():
    text = open(README, encoding="utf-8").read()
    missing = [f"{family}.{name}" for family, name, _ in _jobs() if f"| `{name}` |" not in text]
    assert missing == []
