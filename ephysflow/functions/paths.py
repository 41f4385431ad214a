"""Relative paths of the file inventory: names, suffixes, parents, globs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def last_component(path: str | Column) -> Column:
    """Text after the last ``/`` (the whole path when it has none)."""
    return F.substring_index(_c(path), "/", -1)


def first_component(path: str | Column) -> Column:
    return F.substring_index(_c(path), "/", 1)


def parent_dir(path: str | Column) -> Column:
    """Path before the last ``/``; ``''`` at top level."""
    p = _c(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_replace(p, r"/[^/]*\z", "")).otherwise(F.lit(""))


def depth(path: str | Column) -> Column:
    """Number of components: ``/`` count + 1."""
    p = _c(path)
    return (F.length(p) - F.length(F.regexp_replace(p, "/", "")) + 1).cast("int")


def suffix(name: str | Column) -> Column:
    """From the last ``.`` of a name inclusive; ``''`` when no ``.`` follows the first character."""
    return F.regexp_extract(_c(name), r"(?s)^.+(\.[^.]*)\z", 1)


def stem(name: str | Column) -> Column:
    """Name without :func:`suffix`."""
    n = _c(name)
    return F.substring(n, F.lit(1), F.length(n) - F.length(suffix(n)))


def is_top_level(path: str | Column) -> Column:
    p = _c(path)
    return (p != "") & (F.instr(p, "/") == 0)


def ancestors(path: str | Column) -> Column:
    """Array of every ancestor directory of a path: ``''``, then each ``/``-prefix."""
    p = _c(path)
    parts = F.split(p, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.array_join(F.slice(parts, 1, i), "/"))


def glob_regex(glob: str | Column, star: str = "[^/]*", question: str = "[^/]") -> Column:
    """Translate a shell glob held in a column into an anchored Java regex.

    Regex metacharacters are escaped, ``*`` becomes ``star`` and ``?`` becomes
    ``question`` (by default neither crosses a ``/``).
    """
    g = _c(glob)
    escaped = F.regexp_replace(g, r"([\\.\[\]{}()+^$|])", r"\\$1")
    escaped = F.regexp_replace(escaped, r"\*", star.replace("\\", "\\\\").replace("$", "\\$"))
    escaped = F.regexp_replace(escaped, r"\?", question.replace("\\", "\\\\").replace("$", "\\$"))
    return F.concat(F.lit("^"), escaped, F.lit("\\z"))


def glob_to_regex(glob: str, star: str = "[^/]*", question: str = "[^/]") -> str:
    """Python-side form of :func:`glob_regex` for globs given as parameters."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(star)
        elif ch == "?":
            out.append(question)
        elif ch in ".[]{}()+^$|\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "^" + "".join(out) + "\\z"


def rebase(root: str | Column, rel_path: str | Column) -> Column:
    """``rel_path`` placed under another store's ``root`` (one ``/`` between them).

    A file's destination on another store keeps its path relative to the
    session folder.
    """
    r = F.lit(root) if isinstance(root, str) else root
    return F.concat(F.regexp_replace(r, "/+$", ""), F.lit("/"), F.regexp_replace(_c(rel_path), "^/+", ""))


def timestamped_name(stem: str | Column, ts: Column, suffix: str = ".txt") -> Column:
    """``<stem>_<yyyy-MM-dd_HHmm><suffix>``: the name a session's transfer list is saved under."""
    return F.concat(_c(stem), F.lit("_"), F.date_format(ts, "yyyy-MM-dd_HHmm"), F.lit(suffix))
