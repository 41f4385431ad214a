"""Group near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.components import components
from ephysflow.llm.text import UPPER, stored
from ephysflow.sources.tables import read_table

LOWER_CASE = bytes.maketrans(UPPER.encode(), UPPER.lower().encode())
# Sets of four of the eight byte positions: those whose numbers cancel out under
# exclusive or.  For any three positions, one of these 14 sets has none of them.
# So two fingerprints that differ in up to three bytes agree on all of some set.
POSITIONS = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """A 64-bit fingerprint: each bit is the majority among the hashes of the text's shingles."""
    words = (text or b"").translate(LOWER_CASE).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(size)), strict=False))
    n, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for done in range(0, n, HASHES_AT_ONCE):
        some = np.fromiter(hashes, np.dtype("<u8"), min(HASHES_AT_ONCE, n - done))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of each document."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(t.as_py(), shingle) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {key}, fingerprint long")


def link_lists(lists: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each list, as two arrays of places.

    ``lists`` has a number for each fingerprint and is sorted.  Fingerprints of
    one list are compared at growing distance in the arrays.  A pair passes if
    it shares at least ``8 - max_bits`` bytes and then differs in at most
    ``max_bits`` bits.  Pairs that are already joined add no link.
    """
    root = np.arange(len(prints))
    links: list[tuple[int, int]] = []

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    left, step = root[:-1], 1
    while len(left := left[left + step < len(prints)]) and len(left := left[lists[left] == lists[left + step]]):
        apart = prints[left] ^ prints[left + step]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = left[(shared >= 8 - max_bits) & (np.bitwise_count(apart) <= max_bits)]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            if (a := top(i)) != (b := top(i + step)):
                root[max(a, b)] = min(a, b)
                links.append((i, i + step))
        while len(near) and (root[root] != root).any():
            root = root[root]
        step += 1
    return tuple(np.array(links, np.int64).reshape(-1, 2).T)


def counted(postings: DataFrame) -> DataFrame:
    """Postings with the ``length`` of their list; those alone in one are left out."""
    return postings.join(postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1"), "key")


def near_links(nodes: DataFrame, max_bits: int = 3, longest_list: int = 2048) -> DataFrame:
    """Links (a, b) that join all nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` has node and fingerprint, each fingerprint once.  An inverted
    index lists fingerprints under the bytes they have at certain positions.
    Four positions at a time keep its lists short, where a single byte's list
    would hold 1/256 of all fingerprints.  As near fingerprints share a fifth
    byte too, a list longer than ``longest_list`` is split by each of its other
    bytes.  Lists that stay long are split into parts, and every two parts are
    compared as a list of their own, so that no task holds a long list.
    """
    assert max_bits <= 3, "the index finds pairs that differ in up to three bytes"
    masks = [sum(0xFF << 8 * i for i in at) for at in POSITIONS]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))))
                     for i, mask in enumerate(masks)))
    postings = counted(nodes.select("node", "fingerprint", F.posexplode(keys).alias("positions", "key")))
    others = F.array(*(F.array(*(F.lit(8 * p) for p in range(8) if p not in at)) for at in POSITIONS))
    fifth = F.transform(F.get(others, "positions"), lambda bit: F.xxhash64(
        "key", bit, F.call_function("shiftright", "fingerprint", bit).bitwiseAND(F.lit(0xFF))))
    finer = counted(postings.where(F.col("length") > longest_list).select("node", "fingerprint", F.explode(fifth).alias("key")))
    parts = F.ceil(F.col("length") / longest_list)
    own = F.pmod(F.xxhash64("fingerprint"), parts)
    lists = (finer.select("node", "fingerprint", "key", own.alias("own"),
                          F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"))
             .select("node", "fingerprint",
                     F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("list"))
             .union(postings.where(F.col("length") <= longest_list).select("node", "fingerprint", "key")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [b for b in (rest, batch) if b is not None and len(b)]
            if not parts:
                continue
            rows = pa.Table.from_batches(parts).combine_chunks()
            lists = rows["list"].to_numpy()
            # The last list may go on in the next batch.
            whole = len(rows) if batch is None else int(np.searchsorted(lists, lists[-1]))
            left = rows.slice(whole).combine_chunks().to_batches()
            rest = left[0] if left else None
            a, b = link_lists(lists[:whole], rows["fingerprint"].to_numpy()[:whole].view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([rows["node"].take(pa.array(i)).combine_chunks() for i in (a, b)],
                                             ["a", "b"])

    key = nodes.schema["node"].dataType.simpleString()
    return lists.repartition("list").sortWithinPartitions("list").mapInArrow(link, f"a {key}, b {key}")


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (a long) and component_id of each document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked.  component_id is the smallest doc_id that links lead to.  Equal
    fingerprints are compared once, so thousands of copies cost no more than
    one.  Null and empty texts have fingerprint 0 and are linked like others.
    """
    prints = stored(fingerprints(documents, shingle), "fingerprints")
    nodes = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
             .where("node is not null"))
    found = components(near_links(nodes, max_bits))
    groups = nodes.join(found, "node", "left").select("fingerprint", "copies", F.coalesce("component", "node").alias(
        "component_id"))
    # Fewer than a thousand fingerprints can have more than a thousandth of all documents each.
    many = F.col("copies") > prints.count() / 1000
    common = F.broadcast(groups.where(many).drop("copies"))
    rare = prints.join(common, "fingerprint", "left_anti").join(groups.where(~many), "fingerprint", "left")
    return (prints.join(common, "fingerprint").select("doc_id", "fingerprint", "component_id")
            .union(rare.select("doc_id", "fingerprint", "component_id")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
