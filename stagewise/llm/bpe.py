"""Byte-level BPE encoding and decoding with recursive SQL inside each partition.

A text is split into pieces by a pattern. DuckDB, running inside the task, holds
the tokens of every piece it has not met before as rows of (piece, position,
token) and joins neighbours with the merge table. Each round of a recursive query
contracts one pair per piece, the leftmost of the lowest rank, until no pair is
left. Decoding joins token rows with the vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from stagewise.llm.shared import documents

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1_000_000
KNOWN_PIECES = 200_000
# One round of SQL per token is slow for very long pieces, such as a line of dashes. At most 1023.
LONG_PIECE = 200

# A pair's rank, position and next position are packed into one number, whose minimum is the pair to contract.
CONTRACT = """
WITH RECURSIVE parts AS (
  SELECT 0 AS round, piece, pos, pos + 1 AS next, token, right_token FROM fresh
  UNION ALL
  (WITH best AS (
     SELECT piece, min(merged::BIGINT * 1048576 + pos * 1024 + next) AS pair
     FROM parts JOIN merges USING (token, right_token) GROUP BY piece),
   pairs AS (
     SELECT piece, (pair // 1048576)::INT AS merged, (pair // 1024 % 1024)::INT AS spot, pos AS gone, next, right_token
     FROM parts JOIN best USING (piece) WHERE pos = pair % 1024)
   SELECT round + 1, piece, pos,
          CASE WHEN pos = spot THEN pairs.next ELSE parts.next END,
          CASE WHEN pos = spot THEN merged ELSE token END,
          CASE WHEN pos = spot THEN pairs.right_token WHEN parts.next = spot THEN merged ELSE parts.right_token END
   FROM parts JOIN pairs USING (piece) WHERE pos <> gone)
)
SELECT piece, list(token ORDER BY pos) AS tokens
FROM parts SEMI JOIN (SELECT piece, max(round) AS round FROM parts GROUP BY piece) USING (piece, round)
GROUP BY piece
"""
DECODE = """
SELECT doc, string_agg(bytes, '' ORDER BY pos) AS text FROM tokens JOIN vocabulary USING (token) GROUP BY doc
"""


def read_ranks(path: str) -> bytes:
    """A rank file's content: lines of a token in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


def rank_table(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}


class Codec:
    """Encodes and decodes texts by a rank file's content; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        self.ranks = rank_table(ranks)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(SPLIT)
        self.whole = tiktoken.Encoding("pieces", pat_str="(?s:.+)", mergeable_ranks=self.ranks, special_tokens={})
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        pairs = [(self.ranks[t[:i]], self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                 for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        merges = pd.DataFrame(pairs, columns=["token", "right_token", "merged"], dtype=np.int32)
        # Bytes travel as characters 0 to 255, so that SQL can concatenate them as text.
        vocabulary = pd.DataFrame({"token": np.fromiter(self.ranks.values(), np.uint32),
                                   "bytes": [t.decode("latin-1") for t in self.ranks]})
        self.db.execute("CREATE TABLE merges AS SELECT * FROM merges")
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM vocabulary")

    def _learn(self, pieces: set[str]) -> None:
        fresh = []
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                self.known[piece] = self.whole.encode_to_numpy(piece).astype("<u4").tobytes()
            else:
                fresh.append((piece, raw))
        if not fresh:
            return
        single = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        sizes = np.array([len(raw) for _, raw in fresh])
        ends = np.cumsum(sizes)
        tokens = single[np.frombuffer(b"".join(raw for _, raw in fresh), np.uint8)]
        right = np.append(tokens[1:], -1)
        right[ends - 1] = -1
        rows = pd.DataFrame({
            "piece": np.repeat(np.arange(len(fresh), dtype=np.int32), sizes),
            "pos": (np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)).astype(np.int32),
            "token": tokens, "right_token": right.astype(np.int32),
        })
        self.db.register("fresh", rows)
        found = self.db.execute(CONTRACT).fetchnumpy()
        self.db.unregister("fresh")
        for i, tokens in zip(found["piece"].tolist(), found["tokens"]):
            self.known[fresh[i][0]] = np.asarray(tokens, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split.findall(t) for t in texts]
        pieces = set().union(*split)
        new = pieces.difference(self.known)
        if len(self.known) + len(new) > KNOWN_PIECES:  # what these texts use again is worth keeping
            self.known = {piece: self.known[piece] for piece in pieces.intersection(self.known)}
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, s)) for s in split]

    def decode(self, ids: list[bytes]) -> list[bytes]:
        sizes = [len(x) // 4 for x in ids]
        tokens = pd.DataFrame({
            "doc": np.repeat(np.arange(len(ids), dtype=np.int32), sizes), "pos": np.arange(sum(sizes), dtype=np.int32),
            "token": np.frombuffer(b"".join(ids), "<u4"),
        })
        self.db.register("tokens", tokens)
        found = self.db.execute(DECODE).fetchnumpy()
        self.db.unregister("tokens")
        out = [b""] * len(ids)
        for doc, text in zip(found["doc"].tolist(), found["text"]):
            out[doc] = text.encode("latin-1")
        return out


@lru_cache(maxsize=1)
def codec(ranks: bytes) -> Codec:
    """A worker process keeps its codec, and the pieces it has learned, from task to task."""
    return Codec(ranks)


def chunks(texts: list[str], most_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of ``texts`` of at most ``most_chars`` characters (a longer text alone), with their first position."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > most_chars:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every row of ``docs`` and the bytes they decode to: ``doc_id, ids, decoded`` (both binary).

    Reads ``doc_id`` and ``text``; other columns are ignored. A null text counts as empty, and an empty text has
    no ids. Special tokens in a text are ordinary text. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = codec(ranks)
        for batch in batches:
            texts = ["" if pd.isna(t) else t for t in batch["text"]]
            for first, part in chunks(texts):
                ids = own.encode(part)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first:first + len(part)].to_numpy(),
                                    "ids": ids, "decoded": own.decode(ids)})

    return docs.select("doc_id", "text").mapInPandas(code, "doc_id long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of ``docs`` the number of tokens and SHA-256 digests of its ids and of the decoded bytes."""
    return encode_documents(docs, ranks).selectExpr(
        "doc_id", "cast(length(ids) / 4 as long) AS n_tokens", "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256")


def encode_document_table(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text of the documents table with the multilingual vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(documents(spark, data_dir), read_ranks(os.path.join(folder, RANK_FILE)))
