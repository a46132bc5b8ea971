"""Group spelling variants: words that differ from a much more frequent one by a single letter.

The vocabulary is put into Bloom filters, one for each word length, that every task
gets. For each word a task hashes all its edits and looks them up: shorter words by one
deleted letter, words of equal length by one replaced letter. Only edits that a filter
knows become rows, and an exact join with the vocabulary removes those that it only
seemed to know.

A pair is found once, from its longer word or from the smaller of the two letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.shared import checkpointed

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT, TIMES_AS_FREQUENT = 7, 2, 10
# Filters that travel to the tasks together, and words that a task counts before it passes them on.
FILTER_BYTES, COUNTED_WORDS = 128 << 20, 500_000
# A filter has a 64-bit slot for every four words, in which each word sets up to four bits.
WORDS_PER_SLOT, EDITS_AT_ONCE = 4, 1 << 18
BASE, STIR = 0x9E3779B97F4A7C15, np.uint64(0xC2B2AE3D27D4EB4F)
BASE_INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
MARKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(7).integers(0, 64, (4096, 4), np.uint64), axis=1)


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """How often each word of at least ``least_letters`` letters occurs in all texts: ``word, n``.

    Words are maximal runs of Latin letters; A-Z count as lower-case. Null texts have none.
    """
    run = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least_letters)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                # In Latin-1 each of these letters is one byte, and lower() changes A-Z alone.
                counts.update(run.findall((text or "").encode("latin-1", "replace").lower()))
                if len(counts) > COUNTED_WORDS:
                    yield counted(counts)
                    counts.clear()
        yield counted(counts)

    def counted(counts: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in counts], "n": list(counts.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length in code points: the places of its words, and their letters as a table."""
    lengths = words.str.len().to_numpy(np.int64)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        step = max(1, EDITS_AT_ONCE // max(length, 1))
        for own in np.split(at, range(step, len(at), step)):
            letters = np.frombuffer("".join(words.iloc[own]).encode("utf-32-le"), np.uint32).reshape(len(own), length)
            yield length, own, letters.astype(np.uint64)


def _powers(length: int) -> np.ndarray:
    """Weights of a word's letters; the last letter weighs 1."""
    return np.append(np.cumprod(np.full(max(length - 1, 0), BASE, np.uint64))[::-1], np.uint64(1))[-length:]


def _slots(sums: np.ndarray, first: int, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each hashed word in the filter of its length, and the bits that it sets there."""
    mixed = (sums ^ sums >> np.uint64(31)) * STIR
    mixed ^= mixed >> np.uint64(29)
    return first + ((mixed >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64), MARKS[mixed & np.uint64(4095)]


def _filter(words: DataFrame, places: dict[int, tuple[int, int]], size: int) -> np.ndarray:
    """The Bloom filters of some lengths, one after the other, with bits set by all tasks."""

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, letters in _by_length(batch["word"]):
                slot, bits = _slots((letters * _powers(length)).sum(axis=1, dtype=np.uint64), *places[length])
                yield pd.DataFrame({"slot": slot, "bits": bits.view(np.int64)})

    wanted = words.where(F.length("word").isin(list(places))).select("word")
    rows = wanted.mapInPandas(mark, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    known = np.zeros(size, np.uint64)
    known[rows["slot"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return known


def _written(letters: np.ndarray) -> list[str]:
    n, length = letters.shape
    text = letters.astype(np.uint32).tobytes().decode("utf-32-le")
    return [text[i * length:(i + 1) * length] for i in range(n)]


def _known_edits(letters: np.ndarray, alphabet: np.ndarray, known: np.ndarray,
                 places: dict[int, tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits of equally long words that a filter knows: rows of ``letters``, and the letters of each edit."""
    length = letters.shape[1]
    weights = _powers(length)
    terms = letters * weights
    total = terms.sum(axis=1, dtype=np.uint64, keepdims=True)

    def hits(sums: np.ndarray, at: int) -> np.ndarray:
        slot, bits = _slots(sums, *places[at])
        return known[slot] & bits == bits

    if length - 1 in places:
        before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
        # Of equal letters in a row, only the first is deleted: the others give the same word.
        first = np.append(np.ones((len(letters), 1), bool), letters[:, 1:] != letters[:, :-1], axis=1)
        row, gone = np.nonzero(hits(before * BASE_INVERSE + (total - before - terms), length - 1) & first)
        place = np.arange(length - 1) + (np.arange(length - 1) >= gone[:, None])
        yield row, letters[row[:, None], place]
    for letter in alphabet:
        row, changed = np.nonzero(hits(total + (letter - letters) * weights, length) & (letters < letter))
        edit = letters[row]
        edit[np.arange(len(row)), changed] = letter
        yield row, edit


def near_words(words: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter turns into each other, both ways.

    ``words`` has ``word`` (distinct, not empty) and ``n``; the result is ``word, n, near, near_n``. Filters of more
    than ``filter_bytes`` are built and looked up in turns, a range of lengths at a time. A single length beyond that
    keeps a filter of that size, which then lets more edits through to the exact join.
    """
    lengths = [tuple(r) for r in words.groupBy(F.length("word").alias("size")).count().orderBy("size").collect()]
    alphabet = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct().toArrow()["letter"]
    alphabet = np.sort(np.fromiter(map(ord, alphabet.to_pylist()), np.uint64, len(alphabet)))
    turns: list[list[int]] = []
    slots = {size: min(n // WORDS_PER_SLOT + 1, filter_bytes // 16) for size, n in lengths}
    room = 0
    for size, _ in lengths:
        room -= slots[size]
        if room < 0:
            turns.append([])
            room = filter_bytes // 8 - slots[size] - slots.get(size - 1, 0)
        turns[-1].append(size)

    found = None
    for turn in turns:
        places, end = {}, 0
        for size in sorted({s for t in turn for s in (t - 1, t)} & slots.keys()):
            places[size] = (end, slots[size])
            end += slots[size]
        shared = words.sparkSession.sparkContext.broadcast(_filter(words, places, end))

        def look_up(batches: Iterator[pd.DataFrame], places=places, shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, own, letters in _by_length(batch["word"]):
                    for row, edits in _known_edits(letters, alphabet, shared.value, places):
                        if len(row):
                            at = own[row]
                            yield pd.DataFrame({"word": batch["word"].to_numpy()[at], "n": batch["n"].to_numpy()[at], "near": _written(edits)})

        edits = words.where(F.length("word").isin(turn)).select("word", "n").mapInPandas(look_up, "word string, n long, near string")
        exact = checkpointed(edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near"))
        shared.unpersist()
        found = exact if found is None else found.union(exact)
    if found is None:
        found = words.select(F.col("word").alias("near"), "word", "n", F.col("n").alias("near_n")).limit(0)
    ways = [F.struct(F.col(a).alias("word"), F.col(b).alias("n"), F.col(c).alias("near"), F.col(d).alias("near_n"))
            for a, b, c, d in (("word", "n", "near", "near_n"), ("near", "near_n", "word", "n"))]
    return found.select(F.inline(F.array(*ways)))


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   times: int = TIMES_AS_FREQUENT, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """The established form of every word in the texts of ``docs``: ``word, form, root, n, n_near, form_n``.

    Takes words of at least ``least_letters`` letters that occur ``least_count`` times or more. A word's form is the
    most frequent word one letter away, ties going to the first in code-point order, if it is at least ``times`` as
    frequent; else null. ``root`` follows the forms to the last, and is the word itself if it has none. ``n_near``
    counts the words one letter away. Null and empty texts have no words, repeated rows count each time, an empty table
    gives no rows, and other columns are ignored.
    """
    words = checkpointed(word_counts(docs, least_letters).where(F.col("n") >= least_count))
    best = near_words(words, filter_bytes).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.less") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.less")).alias("n"))).alias("to"))
    known = checkpointed(near.select("word", "n", "n_near", F.col("to.form").alias("form"), F.col("to.n").alias("form_n")))
    return known.join(roots(known.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(steps: DataFrame) -> DataFrame:
    """Follow each ``word`` of ``steps(word, root)`` from root to root until the last; there must be no circles.

    Every round doubles the steps taken, so the number of rounds is the logarithm of the longest way.
    """
    while True:
        on = steps.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = checkpointed(steps.join(on, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps
