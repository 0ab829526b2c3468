"""Finding license statements in texts: fixed phrases, and passages that contain most words of a known notice.

The second is an exact set-similarity join of text blocks and notices.  The
words of all notices are ordered by how many documents hold them, the rarest
first.  A block that contains a large enough part of a notice must share one
of its rarest words, so only blocks and notices that do are paired; counts and
places of words rule out more pairs before the last are compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamline.llm.components import stored
from beamline.llm.quality import let
from beamline.operators.joins import join_small

LEAST_SHARE = 0.8  # of a notice's different words

# Labels of phrases whose words stand side by side.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Characteristic sentences of public license notices, with their labels.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with"
    " the License": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
    " License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl",
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words, lower-cased from A to Z: runs of letters, digits and characters beyond ASCII."""
    plain = F.trim(F.regexp_replace(F.translate(text, _UPPER, _LOWER), _BETWEEN, " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def phrase_places(words: Column, phrases: Mapping[str, str]) -> Column:
    """``label``, ``n``, ``first`` and ``last`` of each phrase that ``words`` hold; words are counted from 0."""

    def spaces(x: Column) -> Column:
        return F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))

    def places(line: Column, phrase: str, label: str) -> Column:
        size = len(phrase.split())
        return F.when(
            F.contains(line, F.lit(f" {phrase} ")),
            let(
                F.split(line, f" {phrase}(?= )"),
                lambda parts: F.struct(
                    F.lit(label).alias("label"),
                    (F.size(parts) - 1).cast("long").alias("n"),
                    spaces(parts[0]).cast("long").alias("first"),
                    (spaces(line) - spaces(F.element_at(parts, -1)) - size).cast("long").alias("last"),
                ),
            ),
        )

    line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return let(line, lambda x: F.array_compact(F.array(*(places(x, p, label) for p, label in phrases.items()))))


def by_rarity(docs: DataFrame, text: str, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` ordered by the number of documents that hold each word, the rarest first."""
    held = docs.select(F.explode(F.array_intersect(words_of(F.col(text)), F.lit(vocabulary))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def notice_index(docs: DataFrame, notices: Mapping[str, str], order: list[str], least: float) -> DataFrame:
    """One row per notice and word of its prefix: ``word``, its place ``i`` and the notice's figures.

    A block with ``need`` of a notice's words has one of the notice's first
    ``len - need + 1``.  ``span`` is a power of two that no notice in it exceeds in words.
    """
    rank = {w: i for i, w in enumerate(order)}
    rows = []
    for number, (notice, label) in enumerate(notices.items()):
        words = plain_words(notice)
        own = sorted(set(words), key=rank.__getitem__)
        need = ceil(least * len(own) - 1e-9)
        span = 1 << (len(words) - 1).bit_length()
        rows += [(w, i, number, label, own, need, span) for i, w in enumerate(own[: len(own) - need + 1])]
    return docs.sparkSession.createDataFrame(rows, "word string, i int, notice int, label string, own array<string>, need int, span int")


def plain_words(text: str) -> list[str]:
    """The same words of a short text on the driver."""
    return re.findall(f"[^{_BETWEEN[1:]}", text.translate(str.maketrans(_UPPER, _LOWER)))


def find_notices(texts: DataFrame, index: DataFrame, order: list[str], least: float) -> DataFrame:
    """``row``, ``label`` and ``share``, the largest part of one of the label's notices in one block of the row's ``words``.

    For notices of up to ``span`` words, blocks of twice that many words start
    at every ``span``-th word, so each passage of that length lies in one.
    """
    spans = index.groupBy("span").agg(F.min("need")).collect()

    def blocks(span: int, need: int) -> Column:
        starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(span))
        cut = F.transform(starts, lambda at: F.array_intersect(F.lit(order), F.slice("words", at + 1, 2 * span)))
        enough = F.filter(cut, lambda held: F.size(held) >= need)
        return F.transform(enough, lambda held: F.struct(F.lit(span).alias("span"), F.slice(held, 1, F.size(held) - need + 1).alias("prefix"), held.alias("held")))

    cut = texts.where(F.size("words") > 0).select("row", F.explode(F.flatten(F.array(*(blocks(*s) for s in spans)))).alias("b")).select("row", "b.*")
    firsts = cut.select("row", "span", "held", F.posexplode("prefix").alias("j", "word"))
    paired = join_small(firsts, index, ["span", "word"])
    # With this shared word first, the words after it in the shorter list are the most that can still follow.
    reach = F.least(F.size("own") - F.col("i"), F.size("held") - F.col("j"))
    share = F.size(F.array_intersect("own", "held")) / F.size("own")
    met = paired.where(reach >= F.col("need")).select("row", "label", share.alias("share")).where(F.col("share") >= least - 1e-9)
    return met.groupBy("row", "label").agg(F.max("share").alias("share"))


def find_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    least: float = LEAST_SHARE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``key``, ``n_words``, ``phrases`` and ``notices`` of every row.

    ``phrases`` lists ``label``, ``n``, ``first`` and ``last`` (word places
    from 0) of the phrases found.  ``notices`` lists ``label`` and ``share``
    of the notices of which one block of the text holds at least the share
    ``least`` of the different words.  A null, empty or wordless text has no
    words and nothing in either list; repeated rows and null keys stay; an
    empty table gives no rows; other columns are ignored.
    """
    order = by_rarity(docs, text, sorted({w for notice in notices for w in plain_words(notice)}))
    index = stored(notice_index(docs, notices, order, least), "notice-words")
    firsts = [r.word for r in index.select("word").distinct().collect()]

    words = words_of(F.coalesce(text, F.lit("")))
    facts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            phrase_places(w, phrases).alias("phrases"),
            F.when(F.arrays_overlap(w, F.lit(firsts)), w).alias("words"),  # no other text can hold a notice
        ),
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("row_key"), facts.alias("f")).select("row", "row_key", "f.*")
    scanned = stored(rows, "license-scan")
    found = find_notices(scanned, index, order, least).groupBy("row").agg(F.collect_list(F.struct("label", "share")).alias("notices"))
    joined = scanned.drop("words").join(found, "row", "left")
    none = F.array().cast(found.schema["notices"].dataType)
    return joined.select(F.col("row_key").alias(key), "n_words", "phrases", F.coalesce("notices", none).alias("notices"))
