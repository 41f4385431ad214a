"""Session folder names.

A session folder is named ``DRpilot_<mouse>_<yyyymmdd>`` or
``<10-digit lab id>_<mouse>_<yyyymmdd>``, mice being 6-digit ids.  Folders may
carry a suffix such as ``_surface_channels``.  Everything here returns Column
expressions, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session-name pattern: pilot or lab-id prefix, 6-digit mouse, 8-digit date.
SESSION_PREFIX = r"^((DRpilot|[0-9]{10})_([0-9]{6})_([0-9]{8}))"
SESSION_WHOLE = r"^(DRpilot|[0-9]{10})_([0-9]{6})_([0-9]{8})\z"
PILOT_WHOLE = r"^DRpilot_[0-9]{6}_[0-9]{8}\z"
SURFACE_SUFFIX = "_surface_channels"
TEST_MOUSE = "366122"


def trimmed(text: str | Column) -> Column:
    """``text`` without white space around it, tabs and line breaks included."""
    return F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\n\r\x0b\x0c\u00a0"))


def _date8(text: Column) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd")))


def session_date(folder: str | Column) -> Column:
    """Date of a folder that starts with a session name, else null (also for bad dates)."""
    col = F.col(folder) if isinstance(folder, str) else folder
    return F.when(col.rlike(SESSION_PREFIX),
                  _date8(F.regexp_extract(col, SESSION_PREFIX, 4)))


def session_subject(folder: str | Column) -> Column:
    col = F.col(folder) if isinstance(folder, str) else folder
    return F.when(col.rlike(SESSION_PREFIX), F.regexp_extract(col, SESSION_PREFIX, 3))


def session_id(folder: str | Column) -> Column:
    col = F.col(folder) if isinstance(folder, str) else folder
    return F.when(col.rlike(SESSION_PREFIX), F.regexp_extract(col, SESSION_PREFIX, 1))


def starts_with_session(folder: str | Column) -> Column:
    """Folder starts with a session name whose date is a real calendar date."""
    return session_date(folder).isNotNull()


def is_session_name(folder: str | Column, check_date: bool = False) -> Column:
    """The whole folder name is a session name (optionally with a real date)."""
    col = F.col(folder) if isinstance(folder, str) else folder
    cond = col.rlike(SESSION_WHOLE)
    if check_date:
        cond = cond & session_date(col).isNotNull()
    return F.coalesce(cond, F.lit(False))


def parse_session(folder: str | Column) -> Column:
    """Struct of session_id, subject, date and lims_id (null for pilot folders).

    Unparseable folders (no session prefix or an impossible date) give a
    struct of nulls.
    """
    col = F.col(folder) if isinstance(folder, str) else folder
    date = session_date(col)
    ok = date.isNotNull()
    lab = F.regexp_extract(col, SESSION_PREFIX, 2)
    return F.struct(
        F.when(ok, F.regexp_extract(col, SESSION_PREFIX, 1)).alias("session_id"),
        F.when(ok, F.regexp_extract(col, SESSION_PREFIX, 3)).alias("subject"),
        date.alias("date"),
        F.when(ok & (lab != "DRpilot"), lab.cast("long")).alias("lims_id"),
    )


def asset_id(subject: Column, acq_datetime: Column) -> Column:
    """``ecephys_<subject>_<acq datetime>`` with ``:`` to ``-`` and spaces to ``_``."""
    dt = F.translate(acq_datetime, ": ", "-_")
    return F.concat(F.lit("ecephys_"), subject, F.lit("_"), dt)


def probe_letter(device_name: str | Column) -> Column:
    """Probe letter of a device such as ``ProbeC``: its last character."""
    col = F.col(device_name) if isinstance(device_name, str) else device_name
    return F.substring(col, -1, 1)
