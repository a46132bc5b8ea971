"""Removal of repeated passages against a brute-force version on made-up texts."""

import random

import numpy as np

from stagewise.llm import repeated_text


def brute(rows):
    first = {}
    for i, t in rows:
        data = (t or "").encode()
        for a in range(len(data) - 49):
            first[data[a:a + 50]] = min(first.get(data[a:a + 50], i), i)
    out = {}
    for i, t in rows:
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - 49):
            if first[data[a:a + 50]] < i:
                gone[a:a + 50] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[i] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_repeats_match_brute_force(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefghé ", k=pick.randrange(2, 9)))
    make = lambda n: " ".join(word() for _ in range(n))
    passages = [make(n) for n in (9, 10, 12, 15, 30, 80)]
    rows = []
    for i in range(120):
        parts = [make(pick.randrange(30))]
        for _ in range(pick.randrange(4)):
            parts += [pick.choice(passages), make(pick.randrange(12))]
        rows.append((i * 3 - 20, "".join(parts)))
    rows += [(500 + i, passages[5]) for i in range(20)]
    rows += [(600, None), (601, ""), (602, "x" * 49), (603, "x" * 50), (604, "x" * 5000), (605, "y" + "x" * 70), (606, "ab" * 400), (607, "ba" * 300)]
    near = list(passages[5] * 3)
    for i in range(20):
        near[pick.randrange(len(near))] = "Z"
        rows.append((700 - i, "".join(near)))
    want = brute(rows)
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, part string, spans int")
    for part_bytes in (1 << 24, 5000):
        got = repeated_text.remove_repeats(frame.repartition(7), part_bytes).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert repeated_text.remove_repeats(frame.where("false")).count() == 0


def test_rows_without_id_stay_whole_and_copies_of_a_row_agree(spark):
    text = "one passage of more than fifty bytes that several rows of this test hold"
    frame = spark.createDataFrame([(None, text), (1, text), (2, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeats(frame).collect())
    assert got == [(0, 0), (1, 0), (2, len(text)), (2, len(text))]


def test_very_long_texts(spark):
    pick = random.Random(3)
    passage = "".join(pick.choices("abcdefgh ", k=3000))
    long = "".join(pick.choices("abcdefghi ", k=repeated_text.CHUNK_BYTES)) + passage + "".join(pick.choices("abcdefghi ", k=90_000))
    rows = [(2**60 + 1, long), (5, passage[:200] + "x" + passage[900:]), (2**60 + 3, "y" + long[1000:5000])]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 100_000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == brute(rows)
