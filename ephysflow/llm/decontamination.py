"""Find passages of benchmark items in documents with a prefix-filtered set join."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.text import joined, words
from ephysflow.sources.tables import read_table

# One pass over the bytes of a text: A-Z to lower case, other ASCII but a-z and 0-9 to a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
Shingle = tuple[bytes, ...]


def byte_words(text: bytes | None) -> list[bytes]:
    """The words of :func:`ephysflow.llm.text.words`, as bytes."""
    return (text or b"").translate(WORD_BYTES).split()


def shingles(text: list[bytes], size: int) -> Iterator[Shingle]:
    return zip(*(text[i:] for i in range(size)), strict=False)


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Every ``window`` consecutive words of an item, or all words of a shorter one."""
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             words(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(places, lambda i: F.slice("words", i + 1, window)))
                    .alias("window"))
            .distinct())


def count_shingles(documents: DataFrame, wanted: frozenset[Shingle]) -> Counter:
    """How many documents hold each of the ``wanted`` shingles."""
    known = documents.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = sorted({len(s) for s in known.value})
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                text = byte_words(text.as_py())
                for size in sizes:
                    counts.update(known.value.intersection(shingles(text, size)))
        yield pa.RecordBatch.from_pydict({"shingle": [b" ".join(s) for s in counts], "n": list(counts.values())},
                                         pa.schema([("shingle", pa.binary()), ("n", pa.int64())]))

    counted = documents.select("text").mapInArrow(count, "shingle binary, n long")
    return Counter({tuple(bytes(s).split(b" ")): n for s, n in
                    counted.groupBy("shingle").agg(F.sum("n")).collect()})


def find_passages(documents: DataFrame, windows: list[tuple[str, list[bytes]]], shingle: int) -> DataFrame:
    """Spans of document words that equal one of the ``windows``, and the items they come from."""
    def parts(text: list[bytes]) -> list[Shingle]:
        return list(shingles(text, min(shingle, len(text))))

    counts = count_shingles(documents, frozenset(s for _, text in windows for s in parts(text)))
    # All shingles of a window must occur, so its rarest one alone is the necessary prefix.
    index: dict[int, dict[Shingle, list]] = defaultdict(lambda: defaultdict(list))
    for item, text in windows:
        offset, rarest = min(enumerate(parts(text)), key=lambda s: (counts[s[1]], s[1]))
        index[len(rarest)][rarest].append((offset, text, item))
    known = documents.sparkSession.sparkContext.broadcast({size: dict(by) for size, by in index.items()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = {size: frozenset(by) for size, by in known.value.items()}
        for batch in batches:
            lengths, spans, items = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                text = byte_words(text.as_py())
                hits, hit_items = set(), set()
                for size, by in known.value.items():
                    if not (present := prefixes[size].intersection(shingles(text, size))):
                        continue
                    for at, part in enumerate(shingles(text, size)):
                        for offset, window, item in by[part] if part in present else ():
                            start, end = at - offset, at - offset + len(window)
                            if start >= 0 and end <= len(text) and text[start:end] == window:
                                hits.add((start, end))
                                hit_items.add(item)
                merged: list[dict] = []
                for start, end in sorted(hits):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(end, merged[-1]["end"])
                    else:
                        merged.append({"start": start, "end": end})
                lengths.append(len(text))
                spans.append(merged)
                items.append(sorted(hit_items))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(lengths, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text_hash", "n_words", "spans", "items"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        find, f"doc_id {key}, text_hash long, n_words long, spans array<struct<start: long, end: long>>, "
              "items array<string>")


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, shingle: int = 2,
                       batch: int = 500_000) -> DataFrame:
    """Every passage of ``window`` words or more that a document shares with a benchmark item.

    An item window is contained in a document only if all its shingles are, so
    documents are searched for each window's rarest shingle.  A find is kept if
    the whole window fits there by position and length and its words are equal.

    Benchmark windows are taken in batches of about ``batch``, which bounds what
    the driver and each Python worker hold.  A larger benchmark means more
    passes over the documents.

    Returns doc_id, n_words, spans (start and end of hit words, from 0, in
    order and apart) and items.  Null texts have no words.  Rows equal in
    doc_id and text count as one document; an item without an id is "".
    """
    windows = item_windows(benchmark, window)
    n_batches = max(1, -(-windows.count() // batch))
    found = None
    for i in range(n_batches):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(n_batches)) == i).collect()
        part = find_passages(documents, [(r.item_id, [w.encode() for w in r.window]) for r in rows], shingle)
        found = part if found is None else found.union(part)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    # Spans of different batches can touch or overlap.
    merged = F.aggregate("spans", F.array().cast("array<struct<start: bigint, end: bigint>>"), lambda done, s: F.when(
        F.try_element_at(done, F.lit(-1)).end >= s.start,
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, s.end).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))
    return (found.groupBy("doc_id", "text_hash", "n_words")
            .agg(spans.alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
            .select("doc_id", "n_words", merged.alias("spans"), "items"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    found = benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(joined(F.col("items")), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
