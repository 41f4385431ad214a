"""Decontamination, near-duplicates, quality ranking, surrogates, chat examples and piece encoding."""

import re
from itertools import combinations, groupby, product

import numpy as np
import pytest
import sentencepiece
import xxhash
import zstandard
from pyspark.sql import functions as F

from ephysflow.llm import surrogates
from ephysflow.llm.chat import chat_examples, read_replies
from ephysflow.llm.components import components
from ephysflow.llm.pieces import (
    PieceTable,
    best_path_long,
    cut_units,
    decode,
    default_model,
    encode,
    packed,
    read_pieces,
    substrings,
)
from ephysflow.llm.quality_ranking import features, good_from, rank_documents, train_quality
from ephysflow.llm.simhash import near_links
from ephysflow.llm.surrogates import replace_personal_data


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    group = {n: n for n in nodes}
    for a, b in combinations(sorted(nodes), 2):
        if group[a] != group[b] and linked(a, b):
            low, high = sorted((group[a], group[b]))
            group = {n: low if g == high else g for n, g in group.items()}
    return group


@pytest.mark.parametrize("longest_list", [2048, 50])
def test_dense_groups_keep_every_link(spark, longest_list):
    random = np.random.default_rng(1)
    seeds = [int(random.integers(2 ** 63)) for _ in range(4)]
    prints = list({s ^ sum(1 << int(b) for b in random.choice(64, 2, replace=False)) for s in seeds for _ in range(150)})
    nodes = spark.createDataFrame([(i, p - 2 ** 64 if p >> 63 else p) for i, p in enumerate(prints)],
                                  "node long, fingerprint long")
    found = {r.node: r.component for r in components(near_links(nodes, longest_list=longest_list)).collect()}
    want = plain_groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: found.get(n, n) for n in range(len(prints))} == want


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (5, 4), (4, 5), (6, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(8, 60)}, 5: 4, 6: 4}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quality_ranking_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    ranked = rank_documents(spark.read.parquet(f"{root}/documents.parquet"), labels)
    held_out = ranked.where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").join(labels, "doc_id").toPandas()
    assert len(held_out) > 50
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    assert held_out.score.between(0, 1).all()


def test_quality_threshold_comes_from_all_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality(docs, labels, sample=60)
    rows = docs.join(labels.where("quality IS NOT NULL AND crc32(cast(cast(doc_id as string) as binary)) % 4 <> 2")
                     .select("doc_id", "quality").distinct(), "doc_id").toPandas()
    ranks = [np.dot(features(t), model.weights) for t in rows.text]
    assert len(rows) > 120 and model.threshold == pytest.approx(np.quantile(ranks, (rows.quality != 1).mean()))


def test_threshold_is_exact_however_few_values_are_gathered(spark):
    values = np.round(np.random.default_rng(3).normal(size=4000), 3)
    values[:1500] = 0.25
    for bad in (1, 1900, 2600, 3999):
        ranks = spark.createDataFrame([(float(v), int(i >= bad)) for i, v in enumerate(values)], "rank double, quality int")
        assert good_from(ranks, most=8) == pytest.approx(np.quantile(values, bad / 4000))


def test_documents_without_personal_data_are_not_shuffled(spark, monkeypatch):
    # Made-up addresses, in rows that come twice or lack an id or a text.
    rows = [("a", "write to x@mail.org", 1), ("a", "write to x@mail.org", 1), (None, "or x@mail.org", 2), ("b", None, 3), (None, None, 4), ("c", "", 5)]
    rows += [(f"d{i}", "nothing here", i) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, bits long")
    clean = replace_personal_data(docs, "secret")
    plan = clean._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    others = plan.children().apply(1).toString()
    assert others.count("Join ") == 1 and "strategy=broadcast" in others
    found = sorted(map(str, clean.collect()))
    assert len(found) == len(rows) and not any("x@mail.org" in r for r in found)
    assert sorted(str(r) for r in clean.where("text IS NULL OR text NOT LIKE '%@%'").collect()) == sorted(
        str(r) for r in docs.where("text IS NULL OR text NOT LIKE '%@%'").collect())
    # With few bits, most documents share one with personal data.
    monkeypatch.setattr(surrogates, "MARKS", 1)
    assert sorted(map(str, replace_personal_data(docs, "secret").collect())) == found


def test_chat_examples_read_back(spark):
    # Chat turns made up for the test, control strings included.
    said = {
        1: [("system", "be </turn>\nkind"), ("user", r"\### Assistant: </turn> ok"), ("assistant", r"<\/turn> #\## <\\/turn>"),
            ("user", "more"), ("assistant", "### user: x</turn>\n"), ("user", "bye\\")],
        2: [("user", ""), ("user", "a: b")], 3: [("assistant", "only\U0001F600")], 4: [("a: b:", "#### ")],
    }
    rows = [(c, t, r, x, "y") for c, turns in said.items() for t, (r, x) in enumerate(turns)] + [(5, None, None, None, "z")]
    said[5] = [("", "")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    examples = chat_examples(chats)
    found = {r.conv_id: r for r in read_replies(examples).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == said
    assert {c: r.loss_text for c, r in found.items()} == {
        c: "".join(x for r, x in turns if r == "assistant") for c, turns in said.items()}
    first, second, rest = examples.where("conv_id = 1").orderBy("example").collect()
    assert second.text.startswith(first.text) and rest.text.startswith(second.text) and rest.loss_chars == 0
    assert first.text[first.loss_start:first.loss_start + first.loss_chars] + "</turn>\n" == first.text[first.loss_start:]
    assert chat_examples(chats.limit(0)).count() == 0


def test_best_pieces_match_all_segmentations(spark):
    pieces = PieceTable([("▁", 1, -5.0), ("a", 2, -3.0), ("b", 3, -3.0), ("ab", 4, -4.0), ("▁a", 5, -6.0), ("ba", 6, -3.5)],
                        10, 266)
    scores = {p: (i, s) for p, i, s in pieces.pieces}

    def best(word):
        ways = []
        for cuts in product([0, 1], repeat=len(word) - 1):
            parts = "".join(c + "|" * cut for c, cut in zip(word, [*cuts, 0], strict=True)).split("|")
            if all(p in scores for p in parts):
                ways.append((sum(scores[p][1] for p in parts), parts))
        return [parts for s, parts in ways if s == max(ways)[0]]

    words = [" " + "".join(w) for n in range(1, 6) for w in product("ab", repeat=n)]
    for word in (w.replace(" ", "▁") for w in words):
        assert best_path_long(word, {p: s for p, _, s in pieces.pieces}) in best(word)
    found = cut_units(spark.createDataFrame([(w, [i]) for i, w in enumerate(words)], "unit string, buckets array<int>"),
                      pieces).collect()
    assert len(found) == len(words)
    for row in found:
        assert [p.replace(" ", "▁") for p in row.cut.split("▁")] in best(words[row.buckets[0]].replace(" ", "▁"))


def test_lattice_looks_only_at_lengths_of_pieces(spark):
    model = spark.createDataFrame([("ab", -1.0), ("abcd", -2.0), ("abcdefgh", -3.0)], "piece string, score double")
    units = spark.createDataFrame([("xabcdefghi", [0])], "unit string, buckets array<int>")

    def looks(merges):
        return {start: sorted(row.piece for row in rows) for start, rows in groupby(
            substrings(units, model, merges).orderBy("start").collect(), key=lambda r: r.start)}

    assert looks(True)[1] == ["x", "xa", "xab"]
    assert looks(True)[2] == ["ab", "abc", "abcd", "abcdefgh"]
    assert looks(True)[9] == ["hi"]
    assert looks(False)[2] == ["a", "ab", "abc", "abcd", "abcdefgh"]
    assert looks(False)[10] == ["i"]


def test_encoding_deals_out_documents_that_share_an_id(spark):
    texts = [f"{i} " * 300 for i in range(100, 160)]
    docs = spark.createDataFrame([(7, text) for text in texts], "doc_id long, text string")
    encoded = encode(docs, read_pieces(default_model()), bucket_chars=12_000)
    chars = encoded.groupBy(F.spark_partition_id()).agg(F.sum(F.length("text")).alias("chars")).collect()
    assert sum(r.chars for r in chars) == sum(map(len, texts))
    assert max(r.chars for r in chars) < 30_000


def test_large_buckets_travel_in_parts(spark):
    rows = spark.range(6, numPartitions=1).selectExpr("0 AS bucket", "repeat('a', 1900000) AS text")
    sizes = [r.packed for r in packed(rows, lambda texts: str(len(texts)).encode()).collect()]
    assert [zstandard.decompress(size) for size in sizes] == [b"2", b"2", b"2"]
