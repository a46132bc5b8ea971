"""Write a corpus as binary token shards in training order.

Rows are numbered by where they lie in their files, which takes one count per file
and no shuffle. A keyed Feistel network permutes the numbers: it maps one to a slot
in a domain of a power of four, and walks on from slots beyond the last number until
it meets one within, so that every row gets a slot of its own whatever its id.
Ranges of slots become shards. A shard is a flat file
of records of one fixed length, so a reader can start at any record.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.bpe import RANK_FILE, SPLIT, read_ranks, rank_table
from stagewise.llm.shared import checkpointed, documents
from stagewise.session import output_dir

RECORD_TOKENS = 1024
SHARD_DOCS = 8192
ROUNDS = 4
# Odd multipliers that spread the bits of a half of the slot number.
MIX, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed one-to-one map of ``0 .. n - 1`` to itself."""
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for i in range(ROUNDS):
            stirred = (right + np.uint64((key * ROUNDS + i) % 2**64)) * MIX
            left, right = right, left ^ (((stirred ^ (stirred >> np.uint64(29))) * STIR >> np.uint64(32)) & mask)
        out[walking] = left << half | right
        walking = out >= n
    return out.astype(np.int64)


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("shards", pat_str=SPLIT, mergeable_ranks=rank_table(ranks), special_tokens={})


def _write(target: str, docs: Iterator[pd.DataFrame], ranks: bytes, record_tokens: int) -> Iterator[pd.DataFrame]:
    """Write the documents of one shard; a finished file replaces that of an earlier attempt in one step."""
    store, path = fs.FileSystem.from_uri(target)
    own = encoder(ranks)
    end = own.max_token_value + 1
    kind = np.dtype("<u2" if end < 2**16 else "<u4")
    store.create_dir(os.path.dirname(path), recursive=True)
    part = f"{path}.{os.getpid()}.part"
    written = 0
    with store.open_output_stream(part) as file:
        for batch in docs:
            sizes = []
            for text in batch["text"]:
                tokens = own.encode_to_numpy("" if pd.isna(text) else text, disallowed_special=())
                file.write(np.append(tokens, end).astype(kind).tobytes())
                sizes.append(len(tokens) + 1)
            starts = written + np.cumsum([0, *sizes[:-1]])
            written += sum(sizes)
            yield pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "slot": batch["slot"].to_numpy(), "file": target,
                                "first_token": starts, "n_tokens": np.array(sizes, np.int64) - 1})
        file.write(np.full(-written % record_tokens, end, kind).tobytes())
    store.move(part, path)


def numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, number`` for every row of a stored table, and how many numbers there are.

    A number is the rows of all earlier files plus the row's place in its own, so a repeated task finds it again.
    The table of files is broadcast: it has one short row for each file, and the scan keeps the same list in memory.
    """
    place = docs.metadataColumn("_metadata")
    rows = docs.select("doc_id", "text", place["file_path"].alias("stored_in"), place["row_index"].alias("row"))
    earlier = Window.orderBy("stored_in").rowsBetween(Window.unboundedPreceding, -1)
    files = checkpointed(
        rows.groupBy("stored_in").agg((F.max("row") + 1).alias("rows"))
        .withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))))
    n = files.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    return rows.join(F.broadcast(files), "stored_in").select(
        "doc_id", "text", (F.col("before") + F.col("row")).alias("number")), n


def write_token_shards(docs: DataFrame, ranks: bytes, folder: str, key: int = 1, record_tokens: int = RECORD_TOKENS,
                       shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Write ``docs(doc_id, text)`` below ``folder`` and return where each document lies.

    ``docs`` is a table as read from Parquet files. Files hold little-endian unsigned integers of 16 bits, or 32 for
    large vocabularies, in records of ``record_tokens``. Each document is followed by an end token, one above the
    vocabulary, which also fills a file's last record. The result has ``doc_id, slot, file, first_token, n_tokens``
    for every row, and files are written as it is computed. Null texts count as empty. Every row has a slot of its
    own, also if its ``doc_id`` is null or repeated. Other columns are ignored. An empty input writes nothing.
    ``folder`` can be any location that pyarrow reaches, and must be one that all executors share.
    """
    rows, n = numbered(docs)

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(np.int64), n, key))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next((b for b in batches if len(b)), None)
        if first is not None:
            shard = int(first["shard"].iloc[0])
            yield from _write(f"{folder.rstrip('/')}/shard-{shard:08d}.bin", _with(first, batches), ranks, record_tokens)

    placed = rows.select("doc_id", "text", slot("number").alias("slot")).withColumn(
        "shard", F.floor(F.col("slot") / shard_docs).cast("int"))
    return placed.repartitionById(max(1, -(-n // shard_docs)), "shard").sortWithinPartitions("slot").mapInPandas(
        write, "doc_id long, slot long, file string, first_token long, n_tokens long")


def _with(first: pd.DataFrame, rest: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    yield first
    yield from rest


def read_records(file: str, start: int = 0, record_tokens: int = RECORD_TOKENS, kind: str = "<u2") -> Iterator[np.ndarray]:
    """The records of a shard from number ``start`` on, one after another."""
    store, path = fs.FileSystem.from_uri(file)
    size = record_tokens * np.dtype(kind).itemsize
    with store.open_input_file(path) as source:
        source.seek(start * size)
        while record := source.read(size):
            yield np.frombuffer(record, kind)


def write_document_shards(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole documents table as token shards in the shared folder and list where each document lies."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return write_token_shards(documents(spark, data_dir), ranks, output_dir(spark, "token-shards"))
