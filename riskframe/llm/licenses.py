"""License scan: which known license texts and phrases a document contains, found by diagonal voting.

Every rolling word 3-gram of every text is joined to the positions it has in
the license templates.  A template that stands in a text makes its 3-grams hit
at one constant offset (text position minus template position), a diagonal, so
hits are counted per diagonal.  A word added or left out moves the rest of the
template to a neighbouring diagonal; such diagonals are merged, and a span is
verified by the share of the template that stands in it in order.  Templates are
alike in part, so of overlapping spans only the best-covered one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.textarrays import WordHasher, ngram_hashes, text_slices, within
from riskframe.session import ship_with_tasks

GRAM_WORDS = 3

# Phrases that name a license outright; all their words must stand consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Passages of public license texts and notices; most of the words must be there, in order.
PASSAGES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "all-rights-reserved": "All rights reserved. No part of this publication may be reproduced",
}

# A passage counts when this share of its 3-grams is found in one span.
MIN_COVERAGE = 0.8
# Diagonals at most this many words apart belong to one span.
MAX_SHIFT = 4
# No verified span is longer: between two 3-grams of a template at most MAX_SHIFT words are added.
MAX_SPAN_WORDS = (1 + MAX_SHIFT) * max(len(re.findall("[A-Za-z0-9]+", t)) for t in PASSAGES.values())


def template_positions(spark: SparkSession) -> DataFrame:
    """One row per 3-gram of every template: (gram, template, label, phrase, at, grams)."""
    hasher, rows = WordHasher(), []
    templates = [(t, label, True) for t, label in PHRASES.items()] + [(t, label, False) for label, t in PASSAGES.items()]
    for number, (text, label, phrase) in enumerate(templates):
        (_, data, offsets), = text_slices(pa.array([text]))
        grams = ngram_hashes(hasher.words(data, offsets).hashes, GRAM_WORDS).view(np.int64)
        rows += [(int(g), number, label, phrase, at, len(grams)) for at, g in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, label string, phrase boolean, at int, grams int")


def word_grams(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All rolling 3-grams, (id, position, gram), and one row (id, n_words) for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                words = hasher.words(data, offsets)
                grams = ngram_hashes(words.hashes, GRAM_WORDS)
                at, texts = within(words.bounds, GRAM_WORDS)
                n = len(offsets) - 1
                ids = batch.column(0).slice(first, n)
                yield pa.record_batch(
                    [ids.take(pa.array(texts)), pa.array(at - words.bounds[texts], pa.int64()),
                     pa.array(grams[at].view(np.int64)), pa.nulls(len(at), pa.int64())], names=names)
                yield pa.record_batch(
                    [ids, pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(np.diff(words.bounds), pa.int64())], names=names)

    ship_with_tasks()
    names = ["id", "position", "gram", "n_words"]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, position long, gram long, n_words long")


def longest_in_order(positions: list[int], places: list[int]) -> tuple[int, int, int]:
    """(3-grams, first word, last word) of the longest stretch that follows the template, from hits sorted by position.

    Each next 3-gram stands later in text and template, at most ``MAX_SHIFT`` words off its diagonal.
    """
    ending: dict[int, tuple[int, int, int]] = {}  # by place in the template: length, start, position
    best = (0, 0, 0)
    for position, place in zip(positions, places, strict=True):
        length, start = 0, position
        for before, (n, first, at) in ending.items():
            if before < place and at < position and abs((position - at) - (place - before)) <= MAX_SHIFT and n > length:
                length, start = n, first
        if place not in ending or length + 1 >= ending[place][0] or position - ending[place][2] > MAX_SPAN_WORDS:
            ending[place] = (length + 1, start, position)
        best = max(best, (length + 1, start, position + GRAM_WORDS - 1), key=lambda x: x[0])
    return best


def license_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Verified license spans, plus one row per text that carries its number of words.

    Columns: id, n_words (set on the text's own row, which has no label), label,
    phrase (the template is a phrase), first_word, last_word (words from 0, both
    inside the span), coverage (share of the template found).  Null and empty
    texts have 0 words and no span.  Rows that share an id are read as parts of
    one document: n_words is the largest, and equal spans count once.  Other
    columns of ``docs`` are not looked at.
    """
    templates = template_positions(docs.sparkSession)  # a few hundred rows, fixed by this module
    hits = (
        word_grams(docs, id_col, text_col)
        .join(F.broadcast(templates), "gram", "left")
        .where(F.col("template").isNotNull() | F.col("n_words").isNotNull())
    )
    diagonals = hits.groupBy("id", "template", "label", "phrase", "grams", (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"),
        F.collect_set("at").alias("found"),
    )
    hits_of = F.transform("found", lambda at: F.struct((F.col("diagonal") + at).alias("position"), at.alias("place")))
    # A phrase has to stand on one diagonal; a passage may go on at a neighbouring one.
    in_text = Window.partitionBy("id", "template").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(in_text)
    starts = F.when(F.col("phrase") | gap.isNull() | (gap > MAX_SHIFT), 1).otherwise(0)
    spans = (
        diagonals.withColumn("starts", starts)
        .withColumn("span", F.sum("starts").over(in_text))
        .groupBy("id", "template", "label", "phrase", "grams", "span")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list(hits_of))).alias("hits"),
        )
    )
    ship_with_tasks()
    in_order = F.udf(longest_in_order, "covered int, first_word long, last_word long")
    enough = F.when(F.col("phrase"), 1.0).otherwise(MIN_COVERAGE) * F.col("grams")
    own = F.col("template").isNull()
    likely = spans.where(own | (F.size(F.array_distinct("hits.place")) >= enough))
    verified = (
        likely.withColumn("run", in_order("hits.position", "hits.place"))
        .where(own | (F.col("run.covered") >= enough))
        .select("id", "n_words", "template", "label", "phrase", "grams", *[F.when(~own, F.col(f"run.{c}")).alias(c) for c in ("covered", "first_word", "last_word")])
        .withColumn("coverage", F.col("covered") / F.col("grams"))
    )
    # Phrases name a license outright and stand beside any passage.
    rank = F.struct("coverage", "grams", "template")
    passage = F.when(~F.col("phrase"), F.struct(rank.alias("rank"), "template", "first_word", "last_word"))
    nearby = Window.partitionBy("id").orderBy("first_word").rangeBetween(-MAX_SPAN_WORDS, MAX_SPAN_WORDS)
    beaten = F.exists("nearby", lambda x: (x["template"] != F.col("template")) & (x["first_word"] <= F.col("last_word"))
                      & (x["last_word"] >= F.col("first_word")) & (x["rank"] > F.col("rank")))
    return (
        verified.withColumn("rank", rank).withColumn("nearby", F.collect_list(passage).over(nearby))
        .where(F.col("template").isNull() | F.col("phrase") | ~beaten)
        .select("id", "n_words", "label", "phrase", "first_word", "last_word", "coverage")
    )


def _labels(chosen: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document id: its words, the places of license phrases, and all license labels.

    ``first_word`` and ``last_word`` are the smallest and largest start of a phrase;
    ``score`` is the best coverage of any license found, 0 without one.
    """
    phrase = F.col("phrase") == F.lit(True)
    return (
        license_spans(docs, id_col, text_col)
        .groupBy(F.col("id").alias(id_col))
        .agg(
            F.max("n_words").alias("n_words"),
            F.count(F.when(phrase, 1)).alias("n_base"),
            F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
            F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
            _labels(phrase).alias("base_labels"),
            _labels(F.col("label").isNotNull()).alias("labels"),
            F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
        )
    )
