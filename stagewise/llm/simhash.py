"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into segments, and each segment's number of set bits is one
coordinate of a point. Changing one bit moves the point by one step, so the
Manhattan distance of two points is a lower bound of the distance in bits. Points
at most two steps apart share a grid cell at most one step from both; every
fingerprint therefore visits its own cell and the cells next to it, and only
fingerprints that meet in a cell are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.components import connected_components
from stagewise.llm.shared import checkpointed, documents

BITS = 64
SEGMENTS = 16
SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 for a text without words.

    A-Z count as lower-case, words are runs of anything but ASCII white space, and repeated shingles count each
    time. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[-n:] - 1).tolist()
    hashes = np.fromiter(
        map(partial(xxhash.xxh64_intdigest, seed=SEED), map(joined.__getitem__, map(slice, starts, stops))), np.uint64, n)
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, n, 65536):
        set_bits += np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(set_bits * 2 > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of its whole ``text``."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.int64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": prints})

    return docs.select("doc_id", "text").mapInPandas(hashed, "doc_id long, fingerprint long")


def _cells(segments: int):
    """The packed bit counts of a fingerprint's segments, and those one step away in any coordinate."""
    width = BITS // segments
    base = width + 1
    mask = (1 << width) - 1
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(F.lit(mask).cast("long"))).cast("long")
              for i in range(segments)]
    own = sum((c * base**i for i, c in enumerate(counts)), F.lit(0).cast("long"))
    steps = [F.when(c < width, F.col("cell") + base**i) for i, c in enumerate(counts)]
    steps += [F.when(c > 0, F.col("cell") - base**i) for i, c in enumerate(counts)]
    return own, F.explode(F.array_compact(F.array(F.col("cell"), *steps)))


def _meetings(batches: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each cell of a partition that is sorted by cell: each row to the lowest one it is connected with."""
    rest = None
    for batch in batches:
        if rest is not None:
            batch = pd.concat([rest, batch])
        cells = batch["cell"].to_numpy()
        cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        rest = batch.iloc[cut:]
        yield _near(batch.iloc[:cut], most_bits)
    if rest is not None:
        yield _near(rest, most_bits)


def _near(rows: pd.DataFrame, most_bits: int) -> pd.DataFrame:
    cells, node = rows["cell"].to_numpy(), rows["node"].to_numpy()
    prints = rows["fingerprint"].to_numpy().astype(np.uint64)
    below = np.arange(len(rows))
    left, right, ahead = [], [], np.arange(len(rows) - 1)
    step = 1
    while len(ahead):  # compare each row with the next, the next but one, ... of its cell
        ahead = ahead[ahead + step < len(rows)]
        ahead = ahead[cells[ahead] == cells[ahead + step]]
        near = ahead[np.bitwise_count(prints[ahead] ^ prints[ahead + step]) <= most_bits]
        left.append(near)
        right.append(near + step)
        step += 1
    a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (left, right))
    while len(a) and (below[a] != below[b]).any():
        low = np.minimum(below[a], below[b])
        np.minimum.at(below, a, low)
        np.minimum.at(below, b, low)
        below = below[below]
    linked = np.flatnonzero(below != np.arange(len(rows)))
    return pd.DataFrame({"a": node[linked], "b": node[below[linked]]})


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    segments: int = SEGMENTS) -> DataFrame:
    """Fingerprint and group of every row of ``docs``: ``doc_id, fingerprint, component_id``.

    Two rows are linked if their fingerprints differ in at most ``most_bits`` (0 to 2) bits; a group is what
    links reach, named by its smallest ``doc_id``. ``fingerprint`` has 16 hexadecimal digits. Equal fingerprints,
    which copies and all texts without words have, are one node of the graph, so their number does not matter.
    Only distinct fingerprints are compared, and a cell can hold few of them: it fixes the bit count of each
    segment to within one. Rows with a null ``doc_id`` get the group of their fingerprint but never name one.
    """
    if not 0 <= most_bits <= 2:
        raise ValueError("cells next to each other find fingerprints that differ in at most 2 bits")
    prints = checkpointed(fingerprints(docs, shingle_words))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    own, visited = _cells(segments)
    met = (
        nodes.where("node is not null").withColumn("cell", own).withColumn("cell", visited)
        .repartition("cell").sortWithinPartitions("cell", "node")
        .mapInPandas(partial(_meetings, most_bits=most_bits), "a long, b long")
    )
    groups = (
        nodes.join(connected_components(met).withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that name their group: one document of each group of near-duplicates.

    Rows without a ``doc_id`` cannot name a group and are kept.
    """
    dropped = near_duplicates(docs, **options).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole documents table by fingerprints of 3-word shingles that differ in at most 2 bits."""
    return near_duplicates(documents(spark, data_dir))
