"""Named jobs over a folder of lab tables.

Every function here takes ``(spark, root)``, reads the tables it needs from
``root`` and returns the job's result as a DataFrame.  Building one runs
nothing but, for the byte-budget plans, one checkpoint; the work itself runs
when the result is written.
These are the entry points a scheduler, notebook or ``python -m ephysflow``
calls; the operators they compose live in :mod:`ephysflow.operators`, and
:mod:`ephysflow.plans.outputs` holds the steps that write tables and files.
"""
