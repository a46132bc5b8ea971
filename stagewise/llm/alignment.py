"""Align the tokens of two tokenizers through sparse products of token and byte incidence matrices.

Both tokenizers cut the same bytes. With a row for each token and a column for each
byte, the product of one tokenizer's matrix and the other's transpose holds the bytes
that two tokens share: their overlap links. Where both tokenizers step to their next
token at once, a group of tokens ends. A second product, of the matrices that say how
often an id stands in a group, counts the links between ids in each document.

Texts are taken in blocks. What a block knows about a pair of ids is summed before the
shuffle, so even the most frequent pair sends one row for each block.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.bpe import SPLIT
from stagewise.llm.shared import checkpointed, documents

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Bytes of text in a block, and terms that a product adds up at once.
BLOCK_BYTES, TERMS = 2 << 20, 4 << 20
BLOCK = ("doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
         "groups_sha256 array<string>, n_pairs array<int>, cells binary, pairs array<long>, docs array<int>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


class Matrix(NamedTuple):
    """A sparse matrix by rows: row ``i`` has its columns and values from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def matrix(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> Matrix:
    """The matrix with these values; those at the same place add up."""
    width = int(columns.max()) + 1 if len(columns) else 1
    place = rows * width + columns
    if (place[1:] < place[:-1]).any():
        order = np.argsort(place, kind="stable")
        place, values = place[order], values[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(place)])
    values = np.add.reduceat(values, first) if len(first) else values
    rows, columns = np.divmod(place[first], width)
    return Matrix(np.searchsorted(rows, np.arange(n_rows + 1)), columns, values)


def product(a: Matrix, b: Matrix) -> Matrix:
    """``a`` times ``b``, row by row: each entry of a row of ``a`` adds a multiple of a row of ``b``.

    Takes as many rows at once as add up ``TERMS`` terms, so memory follows the result.
    """
    n_rows = len(a.starts) - 1
    sizes = np.diff(b.starts)[a.columns]
    terms = np.append(0, np.cumsum(sizes))
    cuts = np.flatnonzero(np.diff(terms[a.starts] // TERMS)) + 1
    parts = []
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), n_rows]):
        own = slice(a.starts[low], a.starts[high])
        size, before = sizes[own], terms[own]
        at = np.arange(terms[a.starts[low]], terms[a.starts[high]]) + np.repeat(b.starts[a.columns[own]] - before, size)
        rows = np.repeat(np.arange(high - low), np.diff(a.starts[low:high + 1]))
        parts.append(matrix(np.repeat(rows, size), b.columns[at], np.repeat(a.values[own], size) * b.values[at], high - low))
    if len(parts) == 1:
        return parts[0]
    lengths = np.concatenate([np.diff(p.starts) for p in parts])
    return Matrix(np.append(0, np.cumsum(lengths)), np.concatenate([p.columns for p in parts]),
                  np.concatenate([p.values for p in parts]))


def overlap_links(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Matrix:
    """How many bytes each token of one tokenizer shares with each of the other, from the tokens' sizes in bytes."""
    n = int(a_sizes.sum())
    ones = np.ones(n, np.int64)
    a = Matrix(np.append(0, np.cumsum(a_sizes)), np.arange(n), ones)
    b = Matrix(np.arange(n + 1), np.repeat(np.arange(len(b_sizes)), b_sizes), ones)
    return product(a, b)


def token_groups(overlaps: Matrix, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token on both sides. A group ends where both sides step to their next token at once."""
    rows, columns = overlaps.row_of_each(), overlaps.columns
    group = np.cumsum(np.append(0, (rows[1:] != rows[:-1]) & (columns[1:] != columns[:-1])))[: len(rows)]
    b_group = np.zeros(n_b, np.int64)
    b_group[columns] = group
    return group[overlaps.starts[:-1]], b_group


class Tokenizers:
    """The two tokenizers that are compared, with the bytes of each of their tokens."""

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in vocabulary.items() if all(c in byte for c in t)}
        special = {t for t in ranks if t.startswith(b"<|") and t.endswith(b"|>")}
        self.byte_level = tiktoken.Encoding(
            "byte_level", pat_str=SPLIT, mergeable_ranks={t: i for t, i in ranks.items() if t not in special}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [
            bytes([int(p[3:-1], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.fromiter(map(len, x), np.int64, len(x)) for x in (self.a_bytes, self.b_bytes))
        # Each id as it is written in a list of groups, followed by a comma or by the mark that ends its side.
        self.written = [b"%d%b" % (i, mark) for ids, marks in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                        for mark in (marks[:1], marks[1:]) for i in range(len(ids))]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none where a tokenizer does not give back a space and the text."""
        if not text:
            return [], []
        a, b = self.byte_level.encode_ordinary(" " + text), self.pieces.encode(text, num_threads=1)
        whole = b" " + text.encode()
        same = all(b"".join(map(of.__getitem__, ids)) == whole for of, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (a, b) if same else ([], [])


@lru_cache(maxsize=1)
def tokenizers(byte_level_file: str, piece_file: str) -> Tokenizers:
    return Tokenizers(byte_level_file, piece_file)


def _per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between one end and the next."""
    return np.diff(np.append(0, np.cumsum(values))[np.append(0, ends)])


def align_block(ids: list, texts: list[str | None], both: Tokenizers) -> dict[str, list]:
    """One block as a row: the counts of each text, the pairs of ids linked in it, and in how many texts each pair is."""
    encoded = [both.encode(t) for t in texts]
    n_a, n_b = (np.fromiter((len(e[side]) for e in encoded), np.int64, len(encoded)) for side in (0, 1))
    a, b = (np.fromiter((i for e in encoded for i in e[side]), np.int64, int(n.sum())) for side, n in ((0, n_a), (1, n_b)))
    ends_a = np.cumsum(n_a)
    a_group, b_group = token_groups(overlap_links(both.a_sizes[a], both.b_sizes[b]), len(b))
    n_groups = int(a_group[-1]) + 1 if len(a) else 0
    in_a, in_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    text_of = np.repeat(np.arange(len(texts)), n_a)
    group_ends = np.searchsorted(text_of[np.searchsorted(a_group, np.arange(n_groups))], np.arange(len(texts)), "right")

    # Ids of one text are rows, groups are columns; times groups as rows and the other side's ids as columns.
    width = len(both.a_bytes)
    own, row = np.unique(text_of * width + a, return_inverse=True)
    links = product(matrix(row, a_group, np.ones(len(a), np.int64), len(own)),
                    matrix(b_group, b, np.ones(len(b), np.int64), n_groups))
    own = own[links.row_of_each()]
    pairs, cell, docs = np.unique((own % width) << 32 | links.columns, return_inverse=True, return_counts=True)
    cells = np.stack((cell, links.values)).astype(np.uint32)

    # All tokens in the order in which groups are written: one side of a group, then the other.
    last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]] = a + last_a * width
    codes[np.arange(len(b)) + np.cumsum(in_a)[b_group]] = b + 2 * width + last_b * len(both.b_bytes)
    written, ends = list(map(both.written.__getitem__, codes.tolist())), np.cumsum(n_a + n_b).tolist()
    hashes = [hashlib.sha256(b"".join(written[s:e])[:-1]).hexdigest() if e > s else "" for s, e in zip([0, *ends], ends)]
    return {
        "doc_id": [ids], "n_a": [n_a], "n_b": [n_b], "n_groups": [np.diff(np.append(0, group_ends))],
        "n_links": [_per_text(in_a * in_b, group_ends)], "groups_sha256": [hashes],
        "n_pairs": [np.bincount(own // width, minlength=len(texts))],
        "cells": [zstandard.compress(cells.tobytes(), 1)], "pairs": [pairs], "docs": [docs],
    }


def aligned_blocks(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align all texts once and store the result, a row with a ``block`` number for every two megabytes of text."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(byte_level_file, piece_file)
        types = None
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            size = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts]) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
            for low, high in zip(cuts, cuts[1:]):
                if high > low:
                    row = align_block(ids[low:high].to_pylist(), texts[low:high].to_pylist(), both)
                    types = types or _arrow_schema()
                    yield pa.RecordBatch.from_arrays([pa.array(row[f.name], f.type) for f in types], schema=types)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return checkpointed(rows.mapInArrow(align, BLOCK).withColumn("block", F.monotonically_increasing_id()))


def _arrow_schema() -> pa.Schema:
    kinds = {"array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
             "array<string>": pa.list_(pa.string()), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in BLOCK.split(", "))])


def linked_ids(blocks: DataFrame) -> DataFrame:
    """How the two vocabularies correspond: ``pair, a, b, n_docs, best``.

    ``n_docs`` documents hold token ids ``a`` and ``b`` linked; ``best`` marks the pairs that are the most frequent
    of their ``a``, ties included. A window holds one id of the first vocabulary, so the second one bounds it.
    """
    counts = (
        blocks.select(F.arrays_zip("pairs", "docs").alias("both")).select(F.inline("both"))
        .groupBy(F.col("pairs").alias("pair")).agg(F.sum("docs").alias("n_docs"))
        .withColumn("a", F.shiftright("pair", 32)).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    )
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a"))).select(
        "pair", "a", "b", "n_docs", "best")


def _weighed(block: pa.Table, weights: pa.Table) -> pa.Table:
    """The documents of one block, with their links weighed by how common each pair of ids is."""
    flat = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name not in ("cells", "block")}
    cell, links = np.frombuffer(zstandard.decompress(block.column("cells")[0].as_py()), np.uint32).reshape(2, -1).astype(np.int64)
    at = weights.column("at").to_numpy()
    n_docs, best = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    n_docs[at], best[at] = weights.column("n_docs").to_numpy(), weights.column("best").to_numpy()
    ends = np.cumsum(flat.pop("n_pairs").to_numpy())
    flat["n_best"] = pa.array(_per_text(links * best[cell], ends))
    flat["count_sum"] = pa.array(_per_text(links * n_docs[cell], ends))
    return pa.table({c.split(" ")[0]: flat[c.split(" ")[0]] for c in RESULT.split(", ")})


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align both tokenizers' tokens in each row of ``docs``, read from ``doc_id`` and ``text``.

    Returns ``doc_id``, the number of tokens on both sides, groups and links (pairs of tokens in one group), how many
    links join an id of the first vocabulary to its most frequent partner (``n_best``, ties included), the sum over
    links of the documents that have the same pair of ids linked (``count_sum``), and the SHA-256 of the groups.

    Null and empty texts, and texts that a tokenizer changes, have no tokens, zeros and an empty hash. Repeated rows
    and null ids count as documents of their own. An empty table gives no rows. Other columns are ignored.
    """
    blocks = aligned_blocks(docs, byte_level_file, piece_file)
    places = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    weights = places.join(linked_ids(blocks), "pair").select(F.col("block").alias("of"), "at", "n_docs", F.col("best").cast("int").alias("best"))
    return (
        blocks.drop("pairs", "docs").groupBy("block").cogroup(weights.groupBy("of")).applyInArrow(_weighed, RESULT))


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer over the whole documents table."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(
        documents(spark, data_dir), os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE))
