"""ephysflow: Spark jobs for a Neuropixels electrophysiology lab.

Four families of jobs, all written against the DataFrame API so that every
session of every store is processed at once:

* spike and trial analytics  (:mod:`ephysflow.operators.spikes`)
* the session catalog and config forms  (:mod:`ephysflow.operators.catalog`)
* storage reconciliation plans  (:mod:`ephysflow.operators.storage`)
* stimulus timelines  (:mod:`ephysflow.operators.stimuli`)

plus rig history (:mod:`ephysflow.operators.history`), readers of raw text
sources (:mod:`ephysflow.sources`), writers of plan tables and text files
(:mod:`ephysflow.plans`) and Structured Streaming jobs
(:mod:`ephysflow.streaming`).  ``python -m ephysflow <family>.<job> <root> <out>``
runs any job from the command line.
"""

__version__ = "0.1.0"
