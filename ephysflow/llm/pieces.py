"""Encode texts as SentencePiece ids and decode them again."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ephysflow.sources.tables import read_table

SPACE = "▁"
# No piece reaches from one unit into the next.  Units are letters, a digit, other
# characters or a line break, each with the spaces before it, or spaces at the end.
# A raised 2 counts among the others, as models have a piece of it and a dot.
UNITS = re.compile(r" *[^\W\d_²]+| *\d| *(?:[^\w \n]|[_²])+| *\n| +")
# A longer unit has too many edges for a lattice in one row.
LONGEST_LATTICE = 500
AFTER_SPACE = re.compile(" ( *[^ ]*)")
# Texts are packed, encoded and handed on in parts of about this size.
PART_BYTES = 4_000_000
# Ids are counted in so many ranges to deal documents out evenly.
RANGES = 10_000


class PieceTable(NamedTuple):
    """The pieces of a model: (piece, id, score), and the id of the first of 256 byte pieces.

    With ``merges``, a score is the rank of a merge: the highest comes first.
    Otherwise it is a log-probability, and those of a path add up.
    """

    pieces: list[tuple[str, int, float]]
    first_byte: int
    size: int
    merges: bool = False


def read_pieces(model_file: str) -> PieceTable:
    """Read a SentencePiece model that keeps texts as they are and falls back to bytes."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only models that keep all characters and begin with a space are supported")
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    merges = model.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
    pieces = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
    if not all(UNITS.fullmatch(p.replace(SPACE, " ")) for p, _, _ in pieces):
        raise ValueError("the model has pieces that join letters with other characters")
    first_byte = next(i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE)
    return PieceTable(pieces, first_byte, len(model.pieces), merges)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(text: str | None) -> list[str]:
    """The text between spaces; of several spaces, all but the first stay before their word."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    return AFTER_SPACE.findall(" " + text) if text[0] == " " or "  " in text else text.split(" ")


def units(word: str) -> list[str]:
    return UNITS.findall(" " + word)


class Worked(dict):
    """A dictionary that works out each missing value once."""

    def __init__(self, work_out: Callable[[str], bytes], known: dict[str, bytes] | None = None) -> None:
        super().__init__(known or {})
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.work_out(key)
        return value


def merge_cuts(edges: Column, length: Column) -> Column:
    """Where pieces begin after all merges, best first; the end of the unit comes last.

    An edge is a merge if exactly two pieces lie between its ends.
    """
    def merge(cuts: Column, edge: Column) -> Column:
        at = F.array_position(cuts, edge.start).cast("int")
        return F.when((at > 0) & (F.get(cuts, at + 1) == edge.end), F.array_remove(cuts, F.get(cuts, at))).otherwise(cuts)

    return F.aggregate(edges, F.sequence(F.lit(1), length + 1), merge)


def best_path_cuts(edges: Column) -> Column:
    """Where the pieces of the path with the highest total score begin; the end comes last.

    Viterbi: edges come in the order of their ends, and the best path to each place is kept.
    """
    def step(paths: Column, edge: Column) -> Column:
        before = F.element_at(paths, edge.start)
        path = F.struct((before.score + edge.score).alias("score"), F.concat(before.cuts, F.array(edge.end)).alias("cuts"))
        return (F.when(F.size(paths) < edge.end, F.concat(paths, F.array(path)))
                .when(F.element_at(paths, -1).score < before.score + edge.score,
                      F.concat(F.slice(paths, 1, F.size(paths) - 1), F.array(path)))
                .otherwise(paths))

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(1)).alias("cuts")))
    return F.aggregate(edges, start, step, lambda paths: F.element_at(paths, -1).cuts)


def merge_long(unit: str, scores: dict[str, float]) -> list[str]:
    """The pieces of a long unit after all merges, best first, then from the left."""
    parts, n = list(unit), len(unit)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    waiting: list[tuple[float, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n and (piece := parts[i] + parts[after[i]]) in scores:
            heappush(waiting, (-scores[piece], i, piece))

    for i in range(n):
        offer(i)
    while waiting:
        _, i, piece = heappop(waiting)
        j = after[i]
        if parts[i] and j < n and parts[i] + parts[j] == piece:
            parts[i], parts[j], after[i] = piece, "", after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(before[i])
            offer(i)
    return [part for part in parts if part]


def best_path_long(unit: str, scores: dict[str, float]) -> list[str]:
    """The pieces of a long unit on the path with the highest total score."""
    reach, worst = max(map(len, scores)), min(scores.values()) - 10
    best = [(0.0, 0)]
    for end in range(1, len(unit) + 1):
        ways = ((best[start][0] + scores.get(unit[start:end], worst), start) for start in range(max(0, end - reach), end)
                if end - start == 1 or unit[start:end] in scores)
        best.append(max(ways, key=lambda way: way[0]))
    pieces, end = [], len(unit)
    while end:
        pieces.append(unit[best[end][1]:end])
        end = best[end][1]
    return pieces[::-1]


def substrings(distinct: DataFrame, model: DataFrame, merges: bool) -> DataFrame:
    """The substrings of each ``unit`` that can be a ``piece`` of the model, with their ends.

    Of four characters and more, only those as long as a piece with the same
    first four are among them.  Single characters are all there, but with
    ``merges``, which begin with them, only the first.
    """
    short, single = F.array(F.lit(2), F.lit(3)), F.array(F.lit(1))
    # At most as large as the model's vocabulary, whatever the texts.
    sizes = F.broadcast(model.where(F.length("piece") > 3).groupBy(F.substring("piece", 1, 4).alias("begin"))
                        .agg(F.concat(short, F.collect_set(F.length("piece"))).alias("sizes")))
    looks = F.coalesce("sizes", short)
    looks = F.when((F.col("start") == 1) | F.lit(not merges), F.concat(single, looks)).otherwise(looks)
    return (distinct.select("unit", "buckets", F.explode(F.sequence(F.lit(1), F.length("unit"))).alias("start"))
            .select("unit", F.when(F.col("start") == 1, F.col("buckets")).alias("buckets"), "start",
                    F.substring("unit", F.col("start"), F.lit(4)).alias("begin")).join(sizes, "begin", "left")
            .select("unit", "buckets", "start", F.explode(looks).alias("chars"))
            .select("unit", "buckets", "start", (F.col("start") + F.col("chars")).alias("end"))
            .where(F.col("end") <= F.length("unit") + 1)
            .withColumn("piece", F.col("unit").substr(F.col("start"), F.col("end") - F.col("start"))))


def cut_units(distinct: DataFrame, table: PieceTable) -> DataFrame:
    """Each distinct ``unit`` cut into the pieces of the model.

    The lattice of a unit has an edge for each substring that is a piece, and
    one for each character.  Edges are gathered by unit and folded into one path.

    ``distinct`` has unit and buckets.  Returns buckets and cut, the unit with a
    mark between its pieces.  Characters that are no piece stand alone.
    """
    # At most as large as the model's vocabulary, whatever the texts.
    model = distinct.sparkSession.createDataFrame(
        [(piece.replace(SPACE, " "), score) for piece, _, score in table.pieces], "piece string, score double")
    worst = min(score for _, _, score in table.pieces) - 10
    length, chars = F.length("unit"), F.col("end") - F.col("start")
    edge = (F.when(chars > 1, F.struct((-F.col("score")).alias("rank"), "start", "end")) if table.merges
            else F.struct("end", "start", F.coalesce("score", F.lit(worst)).alias("score")))
    first = (F.col("start") == 1) & (chars == 1)
    lattice = (substrings(distinct, model, table.merges).join(F.broadcast(model), "piece", "left")
               .where(first | (F.col("score").isNotNull() & (chars > 1) if table.merges
                               else F.col("score").isNotNull() | (chars == 1)))
               # One edge of each unit carries its buckets.
               .select("unit", F.when(first, F.col("buckets")).alias("buckets"), edge.alias("edge")))
    edges = F.sort_array(F.collect_list("edge"))
    cuts = merge_cuts(F.col("edges"), length) if table.merges else best_path_cuts(F.col("edges"))
    pieces = F.transform(F.slice("cuts", 1, F.size("cuts") - 1),
                         lambda cut, i: F.col("unit").substr(cut, F.get("cuts", i + 1) - cut))
    return (lattice.groupBy("unit").agg(F.first("buckets", ignorenulls=True).alias("buckets"), edges.alias("edges"))
            .select("unit", "buckets", cuts.alias("cuts"))
            .select("buckets", F.array_join(pieces, SPACE).alias("cut")))


def packed(rows: DataFrame, pack: Callable[[pa.Array], bytes]) -> DataFrame:
    """The values (second column) of each bucket (first) as compressed bytes, which take less room in a shuffle."""
    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            buckets = batch.column(0).to_numpy()[order]
            values = batch.column(1).take(pa.array(order))
            most = max(1, len(order) * PART_BYTES // max(values.nbytes, 1))
            starts = np.union1d(np.flatnonzero(np.diff(buckets, prepend=-1)), np.arange(0, len(order), most))
            parts = [zstandard.compress(pack(values.slice(start, end - start)), 1)
                     for start, end in zip(starts, [*starts[1:], len(order)], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array(buckets[starts]), pa.array(parts, pa.binary())],
                                             ["bucket", "packed"])

    return rows.mapInArrow(pack_buckets, "bucket int, packed binary")


def rows_to_bytes(rows: pa.StructArray) -> bytes:
    batch, sink = pa.RecordBatch.from_struct_array(rows), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue()


def cuts_to_bytes(cuts: pa.StringArray) -> bytes:
    """Cut units with two marks between them, as no piece is empty."""
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(cuts)], pa.int32()), cuts), 2 * SPACE)
    return joined[0].as_buffer().to_pybytes()


def buckets_of(documents: DataFrame, bucket_chars: int) -> tuple[Column, int, int]:
    """Deals documents into buckets of about ``bucket_chars`` characters.  Returns bucket, their number and all characters.

    Neighbouring ids share a bucket, as they mostly share a file and so send its words once.
    """
    number = F.col("doc_id").try_cast("double")
    low, high = (F.lit(end).cast("double") for end in documents.agg(F.min(number), F.max(number)).first())
    near = F.coalesce(F.floor((number - low) / (high - low + 1) * (RANGES - 1)).cast("int"), F.lit(RANGES - 1))
    # At most one row for each range, whatever the documents.
    sizes = dict(documents.groupBy(near.alias("near")).agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).collect())
    before = [0, *accumulate(sizes.get(i, 0) for i in range(RANGES))]
    begins = F.split(F.lit(",".join(map(str, before))), ",").cast("array<long>")
    # Within a range, documents are spread evenly over its characters.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1000)) / 1000
    begin, end = F.get(begins, near), F.get(begins, near + 1)
    return F.floor((begin + (end - begin) * place) / bucket_chars).cast("int"), before[-1] // bucket_chars + 1, before[-1]


def encode(documents: DataFrame, table: PieceTable, bucket_chars: int = 20_000_000,
           lattice_chars: int = 2_000_000) -> DataFrame:
    """``documents`` with ``pieces``, the ids of each whole text.

    Each distinct unit is cut once, however often it occurs.  Documents are
    dealt into buckets of about ``bucket_chars`` characters, and each bucket
    meets its own units only.  So no task needs the vocabulary of the whole
    corpus, and a frequent unit is one row for each bucket.

    Ids are those that the model's own library gives.  Units too long for a
    lattice are cut where their text is encoded.  Null and empty texts have no ids.  Every row and
    column stays; ``pieces`` is replaced if there.
    """
    documents = documents.drop("pieces")
    bucket, buckets, chars = buckets_of(documents, bucket_chars)
    bucket = bucket.alias("bucket")

    def distinct_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, set[str]] = {}
        for batch in batches:
            for bucket, text in zip(batch.column("bucket").to_pylist(), batch.column("text"), strict=True):
                seen.setdefault(bucket, set()).update(words(text.as_py()))
            if sum(map(len, seen.values())) > 1_000_000:
                yield from as_batches(seen)
                seen = {}
        yield from as_batches(seen)

    def as_batches(seen: dict[int, set[str]]) -> Iterator[pa.RecordBatch]:
        for bucket, found in seen.items():
            # A word of letters is one unit.
            of_words = {" " + word for word in found if word.isalpha()}
            of_words.update(unit for word in found if not word.isalpha() for unit in units(word))
            of_words = [unit for unit in of_words if len(unit) <= LONGEST_LATTICE]
            yield pa.RecordBatch.from_arrays([pa.array([bucket] * len(of_words), pa.int32()),
                                              pa.array(of_words, pa.string())], ["bucket", "unit"])

    # Lattices hold many edges for each unit, so units are dealt out finely.
    distinct = (documents.select(bucket, "text").mapInArrow(distinct_units, "bucket int, unit string")
                .repartition(chars // lattice_chars + 1, "unit")
                .groupBy("unit").agg(F.collect_set("bucket").alias("buckets")))
    cut = cut_units(distinct, table).select(F.explode("buckets").alias("bucket"), "cut")

    byte_ids = [np.int32(table.first_byte + byte).tobytes() for byte in range(256)]
    known = {piece.replace(SPACE, " "): np.int32(i).tobytes() for piece, i, _ in table.pieces}
    scores = {piece.replace(SPACE, " "): score for piece, _, score in table.pieces}
    cut_long = merge_long if table.merges else best_path_long

    def empty_ids(piece_ids: Worked) -> tuple[Worked, Worked]:
        """Ids by word, and by unit for units within words.  A word's first unit is a word itself."""
        def of_word(word: str) -> bytes:
            first, *others = units(word)
            return word_ids[first[1:]] + b"".join(map(unit_ids.__getitem__, others)) if others else of_long(first)

        def of_long(unit: str) -> bytes:
            return b"".join(map(piece_ids.__getitem__, cut_long(unit, scores)))

        word_ids, unit_ids = Worked(of_word), Worked(of_long)
        return word_ids, unit_ids

    def with_ids(texts: pa.RecordBatch, word_ids: Worked) -> pa.RecordBatch:
        ids = [b"".join(map(word_ids.__getitem__, words(text.as_py()))) for text in texts["text"]]
        offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        return texts.append_column("pieces", pieces)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_ids = Worked(lambda character: b"".join(byte_ids[byte] for byte in character.encode()), known)
        now = None
        for batch in batches:
            for bucket, has_texts, part in zip(*(column.to_pylist() for column in batch.columns[:2]), batch.column(2), strict=True):
                if bucket != now:
                    now, (word_ids, unit_ids) = bucket, empty_ids(piece_ids)
                content = zstandard.decompress(part.as_buffer())
                if has_texts:
                    for texts in pa.ipc.open_stream(content):
                        yield with_ids(texts, word_ids)
                else:
                    for cut in content.decode().split(2 * SPACE):
                        unit, ids = cut.replace(SPACE, ""), b"".join(map(piece_ids.__getitem__, cut.split(SPACE)))
                        if unit[0] == " ":
                            word_ids[unit[1:]] = ids
                        else:
                            unit_ids[unit] = ids

    schema = documents.withColumn("pieces", F.array().cast("array<int>")).schema
    texts = packed(documents.select(bucket, F.struct("*").alias("row")), rows_to_bytes)
    # A task reads the units of its bucket first, then one part of the texts after another.
    return (packed(cut, cuts_to_bytes).select("bucket", F.lit(False).alias("has_texts"), "packed")
            .union(texts.select("bucket", F.lit(True), "packed"))
            .repartitionById(buckets, "bucket").sortWithinPartitions("bucket", "has_texts").mapInArrow(look_up, schema))


def decode(pieces: Column, table: PieceTable) -> Column:
    """The text that an array of ids stands for."""
    written = [""] * table.size
    for piece, i, _ in table.pieces:
        written[i] = piece.replace(SPACE, " ").encode().hex()
    for byte in range(256):
        written[table.first_byte + byte] = f"{byte:02x}"
    by_id = F.split(F.lit(",".join(written)), ",")
    written_out = F.unhex(F.array_join(F.transform(pieces, lambda i: F.get(by_id, i)), ""))
    # The text begins after the space that the model puts before it.
    return F.validate_utf8(F.substring(written_out, 2, 2**31 - 1).cast("string"))


def encoded_documents(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Per document, its SentencePiece ids, and whether they decode to exactly its text."""
    table = read_pieces(model_file or default_model())
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), table)
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                          (decode(F.col("pieces"), table) == F.coalesce("text", F.lit(""))).alias("exact"))
