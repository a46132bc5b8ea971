"""Find license notices in texts by an exact set-similarity join.

A text is cut into overlapping blocks of words, long enough that any notice lies whole
in one of them. A block matches a notice if it holds at least nine tenths of the
notice's distinct words. Words are ordered by how many texts hold them, rarest first,
and three filters leave few pairs to compare:

* prefix: a matching block holds one of the notice's rarest words, as many as may be missing plus one;
* length: it has at least as many words of any notice as must be shared;
* position: what follows the first shared word on both sides must suffice for the rest.

Words that are in no notice cannot be shared and are left out of the blocks.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.shared import documents

# Phrases that name a license wherever their words follow each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# License labels and notices of each, as authors write them into their works.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)
CONTAINED = 0.9
SHORTEST_STEP = 8


class Notice(NamedTuple):
    """A notice's distinct words, rarest first, how many of them a block must hold, and half the length of its blocks."""

    label: str
    words: list[str]
    needed: int
    step: int

    @property
    def prefix(self) -> list[str]:
        return self.words[: len(self.words) - self.needed + 1]


def spaced_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, with one space before, between and behind them."""
    lower = F.translate(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _spaces(spaced: Column) -> Column:
    return (F.octet_length(spaced) - F.octet_length(F.replace(spaced, F.lit(" "), F.lit("")))).cast("long")


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _words(notice: str) -> list[str]:
    return "".join(c.lower() if c.isalnum() else " " for c in notice).split()


def rarest_first(texts: DataFrame, notices: tuple[tuple[str, str], ...]) -> list[str]:
    """All words of the notices, by how many of ``texts`` hold them; a text sends each of them once at most."""
    words = sorted({w for _, notice in notices for w in _words(notice)})
    held = texts.select(F.explode(F.array_intersect(F.split("spaced", " "), _literals(words))).alias("word"))
    counts = dict(map(tuple, held.groupBy("word").count().collect()))
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def prepared(notices: tuple[tuple[str, str], ...], order: list[str], contained: float) -> list[Notice]:
    out = []
    for label, notice in notices:
        words = sorted(set(_words(notice)), key=order.index)
        step = max(SHORTEST_STEP, 1 << (len(_words(notice)) - 1).bit_length())
        out.append(Notice(label, words, math.ceil(round(contained * len(words), 9)), step))
    return out


def matching_blocks(texts: DataFrame, keys: list[str], notices: list[Notice], order: list[str]) -> DataFrame:
    """Every block of ``texts`` that holds enough words of a notice: ``keys``, ``start`` (a word), ``label``, ``contained``.

    A block of a notice starts at every multiple of its ``step`` and is twice as long.
    """
    rows = [(word, at, n.step, n.label, n.words, n.needed) for n in notices for at, word in enumerate(n.prefix)]
    prefixes = texts.sparkSession.createDataFrame(rows, "word string, at int, step int, label string, words array<string>, needed int")
    words = texts.select(*keys, F.split(F.trim("spaced"), " ").alias("words")).where(
        F.arrays_overlap("words", _literals(sorted({r[0] for r in rows}))))
    steps = F.explode(F.array(*[F.lit(s) for s in sorted({n.step for n in notices})]))
    starts = F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.col("step")))
    own = F.array_intersect(_literals(order), F.slice("words", F.col("start") + 1, 2 * F.col("step")))  # in this order
    blocks = words.select("*", steps.alias("step")).select("*", starts.alias("start")).select(*keys, "step", "start", own.alias("own"))
    b, n = F.size("own"), F.size("words")
    shared = F.size(F.array_intersect("own", "words"))
    return (
        blocks.select(*keys, "step", "start", "own", F.posexplode("own").alias("place", "word"))
        .join(F.broadcast(prefixes), ["step", "word"])  # a row for each of the notices' rarest words
        .where((b >= F.col("needed")) & (1 + F.least(n - F.col("at"), b - F.col("place")) - 1 >= F.col("needed")))
        .where(shared >= F.col("needed"))
        .select(*keys, "start", "label", (shared / n).alias("contained"))
    )


def scan_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """License phrases and notices in each row of ``docs``, read from ``doc_id`` and ``text``.

    Returns ``doc_id, n_words``; the number of places where a phrase stands (``n_base``) with the first and last of
    them, counted in words from 0, or null; the labels of phrases (``base_labels``) and of phrases and notices
    (``labels``), distinct, sorted and joined by commas; and ``score``: 1 with a phrase, else the largest part of a
    notice that a block holds, if it is enough for a match, else 0.

    Null and empty texts have no words, empty labels and score 0. Repeated rows and rows without an id are each
    scanned; an empty table gives no rows; other columns are ignored.
    """
    texts = docs.select("doc_id", spaced_words(F.col("text")).alias("spaced")).withColumn("digest", F.xxhash64("spaced"))
    order = rarest_first(texts, notices)
    found = (
        matching_blocks(texts, ["doc_id", "digest"], prepared(notices, order, contained), order)
        .groupBy(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
        .agg(F.collect_set("label").alias("more"), F.max("contained").alias("contained"))
    )
    # Cut before each place: the words of the first piece lead up to the first place, the last piece starts with the last.
    pieces = F.split("spaced", f" (?=(?:{'|'.join(PHRASES)}) )")
    named = [F.when(F.contains("spaced", F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]
    own = texts.select("doc_id", "digest", (_spaces(F.col("spaced")) - 1).alias("n_words"), pieces.alias("pieces"), F.array_compact(F.array(*named)).alias("base"))
    own = own.select(
        "doc_id", "digest", "n_words", "base", (F.size("pieces") - 1).cast("long").alias("n_base"),
        _spaces(F.element_at("pieces", 1)).alias("first"), (F.col("n_words") - _spaces(F.element_at("pieces", -1))).alias("last"))
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return own.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        "doc_id", "n_words", "n_base", F.when(F.col("n_base") > 0, F.col("first")).alias("first_word"),
        F.when(F.col("n_base") > 0, F.col("last")).alias("last_word"), labels(F.col("base")).alias("base_labels"),
        labels(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole documents table for license phrases and notices."""
    return scan_licenses(documents(spark, data_dir))
