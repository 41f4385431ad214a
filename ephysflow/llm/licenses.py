"""Find license notices in documents with an exact set-similarity join."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ephysflow.llm.text import joined, strings, words
from ephysflow.sources.tables import read_table


class Template(NamedTuple):
    """A notice to look for, in lower-case words.

    ``share`` of its distinct words must occur in a block.  A ``phrase`` must
    also stand there word for word.
    """

    label: str
    text: str
    share: float = 1.0
    phrase: bool = False


# Common license phrases and the standard notices of well-known licenses.
TEMPLATES = (
    Template("cc-by", "cc by", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("reserved", "all rights reserved", phrase=True),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met", 0.8),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms "
                    "of the gnu general public license as published by the free software foundation", 0.8),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license", 0.8),
    Template("cc-by-sa", "licensed under the creative commons attribution sharealike license"),
)


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                  block: int = 64) -> DataFrame:
    """Every block of text that holds enough of a license template.

    A block is ``block`` words long and begins every half block, so notices of
    up to half a block lie whole in one.  Longer templates meet blocks of twice,
    four times, ... the length.  Template words are ordered from rare
    to frequent over all documents.  A template and a matching block then share
    one of the template's first ``n - need + 1`` words and one of the block's
    first words likewise, so only those prefixes are joined.  Length and
    position bounds drop most pairs before the word sets are compared.

    Returns doc_id, n_words and found: label, phrase, first_word (from 0),
    share and text of each match.  ``found`` is empty without a match.  A null
    text has no words.  Rows equal in doc_id and text count as one document.
    The template side is a fixed list, so broadcasting it is safe.
    """
    templates = [(t, t.text.split()) for t in templates]
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))

    vocabulary = sorted({w for _, text in templates for w in text})
    counts = dict(docs.select(F.explode(F.array_intersect("words", strings(vocabulary))).alias("word"))
                  .groupBy("word").count().collect())
    by_rarity = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))

    index, least = [], {}
    for template, text in templates:
        terms = sorted(set(text), key=by_rarity.index)
        need = math.ceil(len(terms) * template.share - 1e-9)
        step = block // 2
        while len(text) > step + 1:
            step *= 2
        least[step] = min(need, least.get(step, need))
        index += [(word, step, place, terms, need, text, template.label, template.phrase)
                  for place, word in enumerate(terms[:len(terms) - need + 1])]
    index = documents.sparkSession.createDataFrame(
        index, "term string, step int, place int, template_terms array<string>, need int, template_words array<string>, "
               "label string, phrase boolean")

    def blocks(step: int) -> Column:
        """Blocks that hold the fewest template words any template of their length needs."""
        cut = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step)),
                          lambda s: F.struct(s.alias("start"), F.slice("words", s + 1, 2 * step).alias("words")))
        cut = F.transform(cut, lambda b: F.struct(
            F.lit(step).alias("step"), F.lit(least[step]).alias("least"), b.start.alias("start"), b.words.alias("words"),
            F.array_intersect(strings(by_rarity), b.words).alias("terms")))
        return F.filter(cut, lambda b: F.size(b.terms) >= least[step])

    candidates = (
        docs.select("doc_id", "text_hash", F.size("words").alias("n_words"),
                    F.posexplode_outer(F.concat(*map(blocks, least))).alias("nth", "block"))
        .select("doc_id", "text_hash", "n_words", "nth", "block.*",
                F.posexplode_outer(F.slice("block.terms", 1, F.size("block.terms") - F.col("block.least") + 1))
                .alias("at", "term")))
    shared = F.array_intersect("terms", "template_terms")
    matches = (
        candidates.join(F.broadcast(index), ["term", "step"], "left")
        .withColumn("match", (F.size("terms") >= F.col("need"))
                    & (1 + F.least(F.size("template_terms") - F.col("place") - 1,
                                   F.size("terms") - F.col("at") - 1) >= F.col("need"))
                    # One row for each block and template: that of their first shared word.
                    & (F.size(shared) >= F.col("need")) & (F.element_at(shared, 1) == F.col("term")))
        # The first row of a document stays even without a match, to keep the document.
        .where(F.col("match") | ((F.coalesce("nth", F.lit(0)) == 0) & (F.coalesce("at", F.lit(0)) == 0))))

    # A phrase belongs to the block in whose first half it begins.
    length = F.size("template_words")
    places = F.filter(F.sequence(F.lit(0), F.least(F.size("words") - length, F.col("step") - 1)),
                      lambda i: F.slice("words", i + 1, length) == F.col("template_words"))
    places = F.when(~F.col("phrase"), F.array(F.lit(0))).when(F.size("words") >= length, places)
    found = F.transform(places, lambda i: F.struct(
        "label", "phrase", (F.col("start") + i).cast("long").alias("first_word"),
        (F.size(shared) / F.size("template_terms")).alias("share"),
        F.array_join(F.when(F.col("phrase"), F.slice("words", i + 1, length)).otherwise(F.col("words")), " ")
        .alias("text")))
    return (matches.select("doc_id", "text_hash", "n_words", F.when(F.col("match"), found).alias("found"))
            .groupBy("doc_id", "text_hash", "n_words")
            .agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "found"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the license phrases and notices it holds and where."""
    found = scan_licenses(read_table(spark, root, "documents"))
    phrases = F.filter("found", lambda m: m.phrase)
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.first_word).alias("first_word"), F.array_max(phrases.first_word).alias("last_word"),
        joined(phrases.label).alias("base_labels"), joined(F.col("found.label")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
