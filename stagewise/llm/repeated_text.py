"""Remove passages that repeat across documents, by sorting suffixes column by column.

A passage repeats if some string of 50 bytes in it also starts in a document with
a smaller id. Only places where documents share an anchor can hold one: of the 35
sequences of 16 bytes inside a string of 50, the one with the lowest hash is its
anchor, so equal strings have equal anchors.

1. Anchors are dealt by their hash, and those of more than one document go back
   to their documents, in one row for each bucket of documents.
2. Around them, runs of strings with the same anchor are dealt by the anchor. A
   task sorts all suffixes of its part: in every round each suffix gets the next
   block of symbols to its left, and suffixes keep their order within equal
   blocks, while the length of common prefixes is carried along. The first of
   equal suffixes is that of the smallest document.
3. The places found are joined with the texts.

What repeats within a batch of documents is settled there and only its first
occurrence travels on, so a passage in very many documents does not gather in one
task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.shared import documents

LENGTH = 50
ANCHOR = 16
# Strings that travel together, bytes of text hashed at once, and bytes of text for each part of the anchors.
RUN, CHUNK_BYTES, PART_BYTES = 64, 1 << 19, 8 << 20
BLOCKS = (42, 40, 32, 24, 16, 8, 0)
MIX, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Runs(NamedTuple):
    """Runs of neighbouring strings with one anchor: their text's number, first byte, number of strings, and anchor."""

    text: np.ndarray
    start: np.ndarray
    strings: np.ndarray
    anchor: np.ndarray


def _blocks(data: bytes, at: int, n: int) -> np.ndarray:
    """The eight bytes from each of ``n`` positions on, as numbers."""
    return np.ndarray((n,), "<u8", data, at, (1,))


def anchored_runs(texts: list[bytes], parts: int) -> Runs:
    """All strings of all texts as runs; an anchor is its part in the upper and 32 bits of its hash in the lower half."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    chunk = np.cumsum(sizes) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(chunk[1:] != chunk[:-1]) + 1).tolist(), len(texts)]
    found = [_runs(texts[a:b], a, parts) for a, b in zip(cuts, cuts[1:])]
    return Runs(*map(np.concatenate, zip(*found)))


def _runs(texts: list[bytes], number: int, parts: int) -> Runs:
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    strings = np.maximum(sizes - LENGTH + 1, 0)
    total = int(strings.sum())
    if not total:
        return Runs(*(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64))
    data = b"".join(texts) + bytes(2 * LENGTH)
    n = len(data) - ANCHOR
    low = _blocks(data, 0, n) * MIX ^ (_blocks(data, 8, n) * STIR >> np.uint64(7))
    low = (low ^ low >> np.uint64(29)) * STIR
    low ^= low >> np.uint64(32)
    width, step = LENGTH - ANCHOR + 1, 1
    while 2 * step <= width:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    low = np.minimum(low[: len(low) - width + step], low[width - step:])
    text = np.repeat(np.arange(len(texts)), strings)
    within = np.arange(total) - np.repeat(np.cumsum(strings) - strings, strings)
    hashes = low[np.repeat(np.cumsum(sizes) - sizes, strings) + within]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    new |= (np.arange(total) - np.repeat(first, np.diff(np.append(first, total)))) % RUN == 0
    first = np.flatnonzero(new)
    own = hashes[first]
    return Runs(text[first] + number, within[first], np.diff(np.append(first, total)),
                (own % np.uint64(parts)) << np.uint64(32) | own >> np.uint64(32))


def _groups(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The values of each key; ``keys`` is sorted."""
    if len(keys):
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield from zip(keys[first].tolist(), np.split(values, first[1:]))


def bucket_of(doc: np.ndarray, buckets: int) -> np.ndarray:
    """Neighbouring ids go to different buckets, and ids with a common step do not meet in a few."""
    mixed = doc.astype(np.uint64) * MIX
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _packed(doc: np.ndarray, anchor: np.ndarray) -> bytes:
    """Documents and anchors with their upper and lower halves apart, which compress better."""
    halves = np.concatenate((doc.view(np.uint64), anchor)).view(np.uint32).reshape(-1, 2).T
    return zstandard.compress(halves.tobytes(), 1)


def _unpacked(rows: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The documents and anchors of all rows."""
    docs, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for row in rows:
        halves = np.frombuffer(zstandard.decompress(row), np.uint32).reshape(2, -1).astype(np.uint64)
        doc, anchor = (halves[0] | halves[1] << np.uint64(32)).reshape(2, -1)
        docs.append(doc.view(np.int64))
        anchors.append(anchor)
    return np.concatenate(docs), np.concatenate(anchors)


def _hits(doc: np.ndarray, anchor: np.ndarray, buckets: int) -> pd.DataFrame:
    """Anchors and the documents that hold them, one row for each bucket of documents."""
    bucket = bucket_of(doc, buckets)
    order = np.lexsort((doc, bucket))
    rows = [(b, _packed(doc[own], anchor[own])) for b, own in _groups(bucket[order], order)]
    return pd.DataFrame(rows, columns=["bucket", "hits"])


def _compressed(texts: pd.Series) -> list[bytes]:
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress((t or "").encode()) for t in texts]


def _with_buckets(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy(np.int64)
        yield pd.DataFrame({"doc_id": ids, "bucket": bucket_of(ids, buckets), "packed": _compressed(batch["text"])})


def _offer_anchors(batches: Iterator[pd.DataFrame], parts: int, buckets: int) -> Iterator[pd.DataFrame]:
    """Anchors of a batch, once each, for the task that compares batches; and those that its documents share already."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(np.int64)
        runs = anchored_runs([(t or "").encode() for t in batch["text"]], parts)
        order = np.lexsort((runs.text, runs.anchor))
        anchor, doc = runs.anchor[order], ids[runs.text[order]]
        new = np.append(True, anchor[1:] != anchor[:-1])[: len(anchor)]
        group = np.cumsum(new) - 1
        several = np.zeros(group[-1] + 1 if len(group) else 0, bool)
        several[group[doc != doc[new][group]]] = True
        known = np.flatnonzero(several[group])
        hits = _hits(doc[known], anchor[known], buckets)
        yield hits.assign(part=hits["bucket"] % parts)
        anchor, doc = anchor[new], doc[new]
        to = (anchor >> np.uint64(32)).astype(np.int64)
        offered = [(p, _packed(d, a)) for (p, a), (_, d) in zip(_groups(to, anchor), _groups(to, doc))]
        yield pd.DataFrame(offered, columns=["part", "hits"]).assign(bucket=-1)


def _shared_anchors(batches: Iterator[pd.DataFrame], buckets: int) -> Iterator[pd.DataFrame]:
    """Anchors that several documents have, with these documents."""
    offered: list[bytes] = []
    for batch in batches:
        settled = batch["bucket"] >= 0
        yield batch.loc[settled, ["bucket", "hits"]]
        offered.extend(batch.loc[~settled, "hits"])
    doc, anchor = _unpacked(offered)
    order = np.argsort(anchor, kind="stable")
    anchor, doc = anchor[order], doc[order]
    same = anchor[1:] == anchor[:-1]
    shared = (np.append(same, False) | np.append(False, same))[: len(anchor)]
    yield _hits(doc[shared], anchor[shared], buckets)


def _lowest(pieces: list[bytes], doc: np.ndarray) -> np.ndarray:
    """Whether no smaller document has the same piece."""
    lowest: dict[bytes, int] = {}
    for piece, d in zip(pieces, doc.tolist()):
        if lowest.get(piece, d) >= d:
            lowest[piece] = d
    return np.fromiter(map(lowest.__getitem__, pieces), np.int64, len(pieces)) == doc


def _with_hits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Texts with the shared anchors of their buckets and the documents that hold them.

    Rows are sorted by bucket, with its hits before its texts; only the last bucket can go on in the next batch.
    """
    hits = pd.DataFrame({"bucket": [], "hits": []})
    for batch in batches:
        isnt_text = batch["hits"].notna()
        hits = pd.concat([hits, batch.loc[isnt_text, ["bucket", "hits"]]])
        yield batch[~isnt_text], *_unpacked(hits["hits"])
        hits = hits[hits["bucket"] == batch["bucket"].iloc[-1]] if len(batch) else hits


def _offer_strings(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Runs of strings at shared anchors, once each; and the places that repeat a document of the same batch."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch, holders, shared in _with_hits(batches):
        ids = batch["doc_id"].to_numpy(np.int64)
        order = np.argsort(holders, kind="stable")
        holders, shared = holders[order], shared[order]
        low, high = np.searchsorted(holders, ids), np.searchsorted(holders, ids, "right")
        batch, ids, low, high = batch[high > low], ids[high > low], low[high > low], high[high > low]
        texts = list(map(zstandard.decompress, batch["packed"]))
        runs = anchored_runs(texts, parts)
        bounds = np.searchsorted(runs.text, np.arange(len(texts) + 1))
        keep = np.zeros(len(runs.text), bool)
        for i in range(len(texts)):
            own = slice(bounds[i], bounds[i + 1])
            keep[own] = np.isin(runs.anchor[own], shared[low[i]:high[i]])
        text, start, strings, anchor = (x[keep] for x in runs)
        doc, end = ids[text], start + strings + LENGTH - 1
        pieces = [texts[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
        first = _lowest(pieces, doc)
        part = (anchor >> np.uint64(32)).astype(np.int64)
        offered = []
        for settled in (True, False):
            order = np.flatnonzero(first != settled)
            order = order[np.argsort(part[order], kind="stable")]
            for to, own in _groups(part[order], order):
                strings = b"" if settled else b"".join(map(pieces.__getitem__, own.tolist()))
                columns = doc[own], start[own], (end - start)[own].astype(np.uint8), anchor[own].astype(np.uint32)
                offered.append((to, settled, len(own), pack(b"".join([*(c.tobytes() for c in columns), strings]))))
        yield pd.DataFrame(offered, columns=["part", "settled", "n", "packed"])


def earlier_suffixes(data: bytes, at: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which of the suffixes of ``data`` that start ``at`` share 50 bytes with one of a smaller document.

    Sorts them from the last column to the first. ``common`` numbers the classes of suffixes that agree in all
    columns so far, in order.
    """
    order = np.argsort(doc, kind="stable")
    common = np.zeros(len(at), np.int64)
    for block in BLOCKS:
        symbols = _blocks(data, block, len(data) - block - 7)[at[order]]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        # Suffixes in one class stand together, as their order within equal blocks is that of the last round.
        before = common[order]
        common[order] = np.cumsum(np.append(0, (symbols[1:] != symbols[:-1]) | (before[1:] != before[:-1])))
    smallest = doc[order][np.searchsorted(common[order], common)]
    return smallest < doc


def _merged(spans: np.ndarray) -> np.ndarray:
    """Spans sorted by start, with those that overlap or touch made one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return np.stack((spans[first, 0], reach[np.append(first[1:], len(spans)) - 1]), axis=1)


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"doc_id": doc, "start": start, "end": end})


def _repeated_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The places of each document whose strings also start in a smaller document."""
    found = []
    for batch in batches:
        for row in batch.itertuples(index=False):
            data, n = zstandard.decompress(row.packed), row.n
            doc, start = np.frombuffer(data, np.int64, 2 * n).reshape(2, n)
            size = np.frombuffer(data, np.uint8, n, 16 * n).astype(np.int64)
            if row.settled:
                yield _spans(doc, start, start + size)
            else:
                anchor = np.frombuffer(data[17 * n:21 * n], np.uint32) | np.uint64(row.part) << np.uint64(32)
                found.append((doc, start, size, anchor, data[21 * n:]))
    if not found:
        return
    *columns, strings = zip(*found)
    doc, start, size, anchor = map(np.concatenate, columns)
    data, ends = b"".join(strings), np.cumsum(size)
    pieces = [data[a:b] for a, b in zip((ends - size).tolist(), ends.tolist())]
    first = _lowest(pieces, doc)
    yield _spans(doc[~first], start[~first], (start + size)[~first])
    # Of what is left, only strings at anchors of several documents can still repeat in part.
    order = np.flatnonzero(first)
    order = order[np.lexsort((doc[order], anchor[order]))]
    group = np.cumsum(np.append(0, anchor[order][1:] != anchor[order][:-1]))[: len(order)]
    ends = np.searchsorted(group, group, "right") - 1
    order = order[doc[order][np.searchsorted(group, group)] != doc[order][ends]] if len(order) else order
    if not len(order):
        return
    doc, start, size, data = doc[order], start[order], size[order], b"".join(map(pieces.__getitem__, order.tolist()))
    counts = size - LENGTH + 1
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    doc, start = np.repeat(doc, counts), np.repeat(start, counts) + within
    hit = earlier_suffixes(data + bytes(8), np.repeat(np.cumsum(size) - size, counts) + within, doc)
    doc, start = doc[hit], start[hit]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    # Strings that overlap or touch are one place.
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH))[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    yield _spans(doc[new], start[new], start[last] + LENGTH)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for packed, found in zip(batch["packed"], batch["found"]):
            data = zstandard.decompress(packed)
            spans = np.array([] if found is None else [(s["start"], s["end"]) for s in found], np.int64).reshape(-1, 2)
            spans = _merged(spans) if len(spans) else spans
            edges = [0, *spans.ravel().tolist(), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans), kept, spans.ravel()))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept", "removed"]).assign(doc_id=batch["doc_id"].to_numpy())


def remove_repeats(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without bytes that a 50-byte string covers which also starts in a document with a smaller id.

    Returns for every row ``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) and ``removed``
    (first and end byte of each removed run). Strings are judged on the input, never across documents, and
    repeats within one document stay. Null texts count as empty. A row without a ``doc_id`` takes no part and
    stays whole; rows with the same ``doc_id`` must be copies. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    size, rows = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    parts = int((size or 0) // part_bytes) + 1
    # Each part sends a row to each bucket, so with as many documents in a bucket as there are parts, rows follow documents.
    buckets = rows // parts + 1
    known = texts.where("doc_id is not null")
    hits = (
        known.mapInPandas(partial(_offer_anchors, parts=parts, buckets=buckets), "part int, bucket long, hits binary")
        .repartitionById(parts, "part").mapInPandas(partial(_shared_anchors, buckets=buckets), "bucket long, hits binary")
    )

    @F.pandas_udf("binary")
    def pack(column: pd.Series) -> pd.Series:
        return pd.Series(_compressed(column), dtype=object)

    spans = (
        known.mapInPandas(partial(_with_buckets, buckets=buckets), "doc_id long, bucket long, packed binary").unionByName(hits.withColumn("doc_id", F.lit(0)), allowMissingColumns=True)
        .repartition("bucket").sortWithinPartitions("bucket", F.col("hits").isNull())
        .mapInPandas(partial(_offer_strings, parts=parts), "part int, settled boolean, n int, packed binary")
        .repartitionById(parts, "part").mapInPandas(_repeated_spans, "doc_id long, start long, end long")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("found"))
    )
    packed = texts.select("doc_id", pack("text").alias("packed"))
    return packed.join(spans, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "packed", "found").mapInPandas(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, removed array<long>")


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated passages in the whole documents table and digest what remains of each text."""
    return remove_repeats(documents(spark, data_dir)).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256")
