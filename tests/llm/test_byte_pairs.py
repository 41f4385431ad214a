"""Byte-level BPE against the ids of a tokenizer library, and round trips."""

import hashlib
import os

import numpy as np
import pytest
import tiktoken

from ephysflow.llm.byte_pairs import SPLIT, decode, default_ranks, encode, encoded_bytes, read_ranks


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(default_ranks())


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("library", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)},
                             special_tokens={})


# Made-up texts with white space of all kinds, contractions, control strings, scripts and long runs.
ODD = [None, "", " ", "  a   b \n\n c\t\td ", "we'll  they'Re it's 'em", "<|endoftext|> <|im_start|>", " x  y　",
       "Größe 12345 ½ ²", "日本語のテキスト", "Привет, мир!", "👩‍👩‍👧 ok", "\x00\x01\x7f", "a" * 20_000, "=" * 20_000, "  " * 10_000 + "x",
       "ab " * 50_000, "é", "▁ ▁x", "ĀāĂ ǿ"]


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokens, library):
    documents = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(ODD + ODD[:4])],
                                      "doc_id long, text string, decoded string, ids array<int>")
    encoded = encode(documents, tokens)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"]
    rows = encoded.select("doc_id", "text", "ids", decode(encoded.ids, tokens).alias("back")).collect()
    assert len(rows) == len(ODD) + 4
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or ""), r.text
        assert bytes(r.back).decode() == (r.text or "")
    assert encode(documents.limit(0), tokens).count() == 0


def test_digests_of_documents(spark, data_dir, library):
    root = f"{data_dir}/sf0.001"
    rows = {r.doc_id: r for r in encoded_bytes(spark, root).collect()}
    documents = spark.read.parquet(f"{root}/documents.parquet").collect()
    assert len(rows) == len(documents)
    for d in documents:
        ids = library.encode_ordinary(d.text or "")
        assert rows[d.doc_id][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                      hashlib.sha256((d.text or "").encode()).hexdigest())


def test_rank_file_must_be_whole(tmp_path):
    broken = os.path.join(tmp_path, "ranks")
    with open(broken, "w") as file:
        file.write("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError):
        read_ranks(broken)
