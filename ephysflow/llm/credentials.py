"""Find secrets in documents, weak ones only beside the parts that complete them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.spans import match_spans, replace_in_texts
from ephysflow.llm.text import stored
from ephysflow.sources.tables import read_table

# Clear secrets by themselves, in the order in which equal places are listed.
ASSIGNED = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGNED_VALUE = ASSIGNED.replace("[A-Za-z0-9+/_.=-]+", "([A-Za-z0-9+/_.=-]+)")
CLEAR = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
SHORTEST_VALUE = 6
# Strings that are secret only together: an opaque key, the account it belongs
# to, and the service it opens.  A key has small and capital letters, which
# checksums don't.
WEAK = {"key": r"(?<![A-Za-z0-9+/_-])(?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
        "account": r"(?i:user(?:name)?|login|client_id|account)\x20*[:=]\x20*[A-Za-z0-9@._-]{3,}",
        "endpoint": r"(?:https?|s3|ftp|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"}
KINDS = [*CLEAR, *WEAK]
# What each kind is a part of: secret, identifier or endpoint.
PARTS = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "account": "identifier",
         "endpoint": "endpoint"}
# Accounts and endpoints are secret only beside one of these.  A bare checksum is none.
OPENS = ("assign", "key")


def of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s.start.alias("start"), F.lit(kind).alias("kind"), s.end.alias("end")))


def secret_parts(documents: DataFrame) -> DataFrame:
    """Every clear or weak part of a credential in each document.

    Returns doc_id, row_key (a hash of id and text) and parts (start, kind as
    a place in ``KINDS``, end).  A null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = []
    for rank, (kind, pattern) in enumerate({**CLEAR, **WEAK}.items()):
        spans = match_spans(F.col("text"), pattern)
        if kind == "assign":
            spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s.text, ASSIGNED_VALUE, 1)) >= SHORTEST_VALUE)
        found.append(of_kind(spans, rank))
    return (documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), text.alias("text"))
            .select("doc_id", "row_key", F.concat(*found).alias("parts")))


def linked_parts(parts: DataFrame, scope: int) -> DataFrame:
    """The weak parts that have a part completing them at most ``scope`` characters away.

    A key is completed by an identifier or an endpoint, and both of these by a
    key or a secret with a name.

    An interval join: every part is sent to its stretch of ``scope``
    characters, and every weak part to its own and the next stretches on both
    sides.  A stretch holds few parts, however long the text.
    """
    weak = [KINDS.index(k) for k in WEAK]
    role = F.element_at(F.array(*(F.lit(PARTS[k]) for k in KINDS)), F.col("part.kind") + 1)
    each = (parts.where(F.exists("parts", lambda p: p.kind.isin(weak)) & (F.size("parts") > 1))
            .select("row_key", F.explode("parts").alias("part"))
            .select("row_key", "part", role.alias("role")).distinct())
    first, last = F.floor(F.col("part.start") / scope), F.floor(F.col("part.end") / scope)
    left = (each.where(F.col("part.kind").isin(weak))
            .withColumn("stretch", F.explode(F.sequence(first - 1, last + 1))))
    right = each.select("row_key", F.col("part").alias("other"), F.col("role").alias("other_role"),
                        F.explode(F.sequence(first, last)).alias("stretch"))
    near = ((F.col("other.start") - F.col("part.end") <= scope) & (F.col("part.start") - F.col("other.end") <= scope)
            & (F.col("role") != F.col("other_role"))
            & ((F.col("role") == "secret") | F.col("other.kind").isin([KINDS.index(k) for k in OPENS])))
    return (left.join(right, ["row_key", "stretch"]).where(near)
            .groupBy("row_key").agg(F.collect_set("part").alias("linked")))


def find_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """The secrets of each document, one row for each row of ``documents``.

    Passwords and tokens given by name, access ids and long hexadecimal strings
    are always reported.  An opaque key is reported only if an account name, an
    access id or an address stands at most ``scope`` characters away, as both
    together give access.  Account names and addresses are reported only that
    near to such a key or a named secret.

    Returns doc_id, row_key (a hash of id and text) and spans (start, kind as a
    place in ``KINDS``, end), by start, then kind.  Places are code points.
    """
    parts = stored(secret_parts(documents), "secret-parts")
    clear = F.filter("parts", lambda p: p.kind < len(CLEAR))
    spans = F.concat(clear, F.coalesce("linked", F.array().cast(parts.schema["parts"].dataType)))
    return (parts.join(linked_parts(parts, scope), "row_key", "left")
            .select("doc_id", "row_key", F.array_sort(spans).alias("spans")))


def redact_secrets(documents: DataFrame, scope: int = 200) -> DataFrame:
    """``documents`` with ``[SECRET]`` in place of every secret, and all else as it was."""
    found = (find_secrets(documents, scope).where(F.size("spans") > 0)
             .select("row_key", F.transform("spans", lambda s: F.struct(
                 s.start.alias("start"), s.end.alias("end"), F.lit("[SECRET]").alias("new"))).alias("spans"))
             .dropDuplicates(["row_key"]))
    return replace_in_texts(documents, found)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets in its text: counts, a digest of the clear ones, and all places."""
    found = find_secrets(read_table(spark, root, "documents"))
    clear = F.filter("spans", lambda s: s.kind < len(CLEAR))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s.kind + 1), s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, CLEAR), F.sha2(listed(clear), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
