"""Encode texts as byte-level BPE ids and decode them again."""

from __future__ import annotations

import os
import re
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ephysflow.sources.tables import read_table

# How the vocabularies split a text before any merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A piece model holds text, so each byte is written as a letter of its own, from U+0100 on.
LETTERS = {byte: 0x100 + byte for byte in range(256)}
# Stands between parts that are merged in one go, and has the id of unknown characters.
APART, NO_ID = "\u0200", 2 ** 32 - 1
# A text is always split at a space before other characters.
BEFORE_WORD = re.compile(r" (?=\S)")
# A worker forgets the words it has seen beyond so many, which bounds its memory.
MOST_KNOWN = 500_000


def read_ranks(rank_file: str) -> list[bytes]:
    """The tokens of a rank file (a base64 token and its rank in each line), by rank."""
    with open(rank_file, "rb") as file:
        ranks = {int(rank): b64decode(token) for token, rank in map(bytes.split, file)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must count up from 0")
    if not {bytes([byte]) for byte in range(256)} <= set(ranks.values()):
        raise ValueError("every single byte must be a token")
    return [ranks[rank] for rank in range(len(ranks))]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def in_letters(token: bytes) -> str:
    return token.decode("latin-1").translate(LETTERS)


def piece_model(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model that merges as the ranks say.

    The lowest rank merges first, so a piece scores its negative rank.  Texts
    are taken as they are.  Id 0 is the piece for unknown characters, which
    no text has, and token ``i`` has id ``i + 1``.
    """
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(tokens) + 1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=in_letters(token), score=-rank)
    return model.SerializeToString()


class Encoder:
    """The ids of texts (32-bit, little-endian), with each distinct word and part worked out once."""

    def __init__(self, tokens: list[bytes], model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        self.words: dict[str, bytes] = {}
        # A part that is a token stands for itself, even where merges would not lead to it.
        self.parts = {in_letters(token): np.array(rank, "<u4").tobytes() for rank, token in enumerate(tokens)}

    def learn(self, words: set[str]) -> None:
        """Add words, each with the white space before it."""
        split = {word: [in_letters(part.encode()) for part in self.split(word)] for word in words}
        if new := list({part for parts in split.values() for part in parts if part not in self.parts}):
            # No piece holds the mark between two parts, so merges stay within each.
            ids = np.array(self.processor.encode(APART.join(new)), "<u4") - 1
            ends = np.append(np.flatnonzero(ids == NO_ID), len(ids))
            starts = np.append(0, ends[:-1] + 1)
            packed = ids.tobytes()
            self.parts |= {part: packed[4 * start:4 * end] for part, start, end in zip(new, starts.tolist(), ends.tolist(), strict=True)}
        self.words |= {word: b"".join(map(self.parts.__getitem__, parts)) for word, parts in split.items()}

    def encode(self, text: str) -> bytes:
        first, *rest = BEFORE_WORD.split(text)
        words = [first, *map(" ".__add__, rest)]
        if new := {word for word in words if word not in self.words}:
            self.learn(new)
        return b"".join(map(self.words.__getitem__, words))


def encode(documents: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``documents`` with ``ids``, the byte-level BPE ids of each whole text.

    Each text is split by ``SPLIT``, and the merges within each part follow
    from a SentencePiece model made of the ranks.  Control strings in a text
    are ordinary text.  Null and empty texts have no ids.  Every row and column
    stays; ``ids`` is replaced if there.  Nothing is shuffled.
    """
    documents = documents.drop("ids")
    known = documents.sparkSession.sparkContext.broadcast((tokens, piece_model(tokens)))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*known.value)
        for batch in batches:
            ids = []
            for text in batch.column("text"):
                ids.append(encoder.encode(text.as_py() or ""))
                if len(encoder.words) > MOST_KNOWN:
                    encoder = Encoder(*known.value)
            offsets = np.concatenate([[0], np.cumsum([len(i) // 4 for i in ids])]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "ids"])

    return documents.mapInArrow(encode_batches, documents.withColumn("ids", F.array().cast("array<int>")).schema)


def decode(ids: Column, tokens: list[bytes]) -> Column:
    """The bytes that an array of ids stands for; null has none."""
    @F.arrow_udf(BinaryType())
    def joined_tokens(ids: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(tokens.__getitem__, some.values.to_numpy().tolist() if some.is_valid else ()))
                         for some in ids], pa.binary())

    return joined_tokens(ids)


@F.arrow_udf(BinaryType())
def little_endian(ids: pa.Array) -> pa.Array:
    """An array of ids as 32-bit integers, one after the other."""
    return pa.array([np.array(some.values, "<i4").tobytes() for some in ids], pa.binary())


def encoded_bytes(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Per document, the number of its byte-level BPE ids, and digests of the ids and of what they decode to."""
    tokens = read_ranks(rank_file or default_ranks())
    encoded = encode(read_table(spark, root, "documents").select("doc_id", "text"), tokens).drop("text")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(little_endian("ids"), 256).alias("ids_sha256"),
                          F.sha2(decode(F.col("ids"), tokens), 256).alias("decoded_sha256"))
