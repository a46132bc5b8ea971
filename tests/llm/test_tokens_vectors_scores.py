"""Token coding, token shards, vector searches and classifiers on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from stagewise.llm import bpe, exact_topk, graph_ann, quality, token_shards, toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, score string, size int"
TEXTS = [None, "", " ", "Hello  world,\n\n it's 2024!", "naïve façade — 東京 🚀", "a" * 3000, "-" * 500 + "x", "<|endoftext|> is text",
         "\x00\x1f\r\n\t ", "the of and " * 5000, "it's", "it's"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(texts)], DOCS)


def stored(frame, folder):
    frame.repartition(3).write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def library(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=bpe.rank_table(ranks), special_tokens={})


def test_codec_agrees_with_the_library(ranks):
    pick, known = random.Random(2), library(ranks)
    texts = [t or "" for t in TEXTS] + ["".join(pick.choices("abcdeé  \n'st.,12ß東", k=pick.randrange(60))) for _ in range(500)]
    own = bpe.codec(ranks)
    ids = own.encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [known.encode_ordinary(t) for t in texts]
    assert own.decode(ids) == [t.encode() for t in texts]


def test_token_digests(spark, ranks):
    known = library(ranks)
    got = {r.doc_id: r for r in bpe.token_digests(docs(spark, TEXTS), ranks).collect()}
    for i, text in enumerate(TEXTS):
        ids = known.encode_ordinary(text or "")
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.token_digests(docs(spark, []), ranks).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000])
def test_permutation_is_one_to_one(n):
    slots = token_shards.permute(np.arange(n), n, 5)
    assert sorted(slots) == list(range(n))
    assert n < 64 or (slots != token_shards.permute(np.arange(n), n, 6)).any()


def test_token_shards_round_trip(spark, ranks, scratch):
    known = library(ranks)
    rows = token_shards.write_token_shards(stored(docs(spark, TEXTS), f"{scratch}/in"), ranks, scratch, record_tokens=16, shard_docs=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert sorted(r.slot for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        first = r.first_token // 16
        tokens = np.concatenate(list(token_shards.read_records(r.file, first, 16)))[r.first_token - 16 * first:]
        assert tokens[: r.n_tokens].tolist() == known.encode_ordinary(TEXTS[r.doc_id] or "")
        assert tokens[r.n_tokens] == known.max_token_value + 1
    assert all(os.path.getsize(f) % 32 == 0 for f in {r.file for r in rows})
    assert token_shards.write_token_shards(stored(docs(spark, []), f"{scratch}/none"), ranks, scratch).count() == 0


def test_every_row_has_a_slot_whatever_its_id(spark, ranks, scratch):
    ids = [None] * 12 + [7] * 12 + [-(2**63), 2**63 - 1, 0, 1_000_000] + list(range(10**12, 10**12 + 12))
    rows = spark.createDataFrame([(i, f"text {n}", "x", "y") for n, i in enumerate(ids)], "doc_id long, text string, slot string, file string")
    table = stored(rows, f"{scratch}/in")
    first, again = (token_shards.write_token_shards(table, ranks, f"{scratch}/{run}", shard_docs=8).collect() for run in "ab")
    assert sorted(r.slot for r in first) == list(range(40))
    assert sorted((str(r.doc_id) for r in first)) == sorted(map(str, ids))
    shards = [r.file for r in first]
    assert len(set(shards)) == 5 and all(shards.count(f) == 8 for f in set(shards))
    assert {(r.doc_id, r.slot) for r in first} == {(r.doc_id, r.slot) for r in again}


def vectors():
    pick = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(pick.normal(size=(600, 8)))]
    rows += [(1000 + i, [0.5] * 8) for i in range(50)]  # one vector many times
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], [1e30] * 8]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + [(7, rows[7][1])]


def brute(rows, measure, zero):
    usable = {i: v for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))}
    out = {}
    for q, v in usable.items():
        if q % 50 == 0:
            best = sorted((-measure(v, w), i) for i, w in usable.items() if i != q and len(w) == len(v))[:5]
            out.update({(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)})
    return out


def test_exact_top_k(spark):
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors()], "vec_id long, embedding array<double>, shard string")
    whole = lambda v: [int(np.floor(x * 256)) for x in v]
    want = brute(vectors(), lambda v, w: max(-exact_topk.LONG, min(exact_topk.LONG, sum(a * b for a, b in zip(whole(v), whole(w))))), True)
    got = exact_topk.top_k(frame, F.col("id") % 50 == 0).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want
    assert exact_topk.top_k(frame.where("false"), F.lit(True)).count() == 0


def test_graph_search_finds_the_nearest(spark):
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors()], "vec_id long, embedding array<double>, rank string")
    want = brute(vectors(), lambda v, w: float(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w)), False)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in graph_ann.nearest(frame, F.col("id") % 50 == 0).collect()}
    assert got.keys() == want.keys()
    near = {(q, i) for (q, _), (i, _) in got.items()} & {(q, i) for (q, _), (i, _) in want.items()}
    assert len(near) >= 0.9 * len(want)
    assert all(abs(got[k][1] - want[k][1]) < 1e-12 for k in got if got[k][0] == want[k][0])


def test_repeated_rows_do_not_push_neighbours_out():
    pick = np.random.default_rng(8)
    ids, rows = np.arange(200), pick.normal(size=(200, 8))
    rows[100:] = rows[100]  # one direction many times
    once = graph_ann.PrunedGraph(ids, rows).search(ids, rows, 5)
    often = graph_ann.PrunedGraph(np.repeat(ids, 15), np.repeat(rows, 15, axis=0)).search(ids, rows, 5)
    assert np.bincount(often[0]).tolist() == [5] * 200
    assert often[0].tolist() == once[0].tolist() and often[1].tolist() == once[1].tolist()
    # Ids with many different vectors count once as well.
    near = np.repeat(rows[:20], 12, axis=0) + pick.normal(size=(240, 8)) * 1e-3
    at, found, _ = graph_ann.PrunedGraph(np.repeat(ids[:20], 12), near).search(ids[:20], rows[:20], 5)
    assert all(len(set(found[at == i])) == 5 for i in range(20))


def prose(pick, n):
    return " ".join(pick.choice("lorem ipsum dolor sit amet tempor magna aliqua".split()) for _ in range(n)) + "."


def test_toxicity_separates_held_out_texts(spark):
    pick, rows, labels = random.Random(1), [], []
    for i in range(300):
        bad = i % 3 == 0
        text = prose(pick, pick.randrange(20, 90)) + (" you " + pick.choice(["nitwit", "dullard", "dullards"]) if bad else "")
        rows.append((i, text, "x", 1))
        labels += [(i, int(bad))] if i % 2 else []
    rows += [(900, None, "x", 1), (901, "", "x", 1), (902, "?!", "x", 1)]
    frame = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([*labels, (None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(frame, known).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    wrong = [(i, got[i].score) for i in range(300) if (got[i].score >= 0.7) != (i % 3 == 0)]
    assert not wrong
    assert all(got[i].score < 0.3 for i in (900, 901, 902)) and got[0].evidence
    kept = toxicity.without_toxic(frame, known)
    assert kept.columns == frame.columns and kept.count() == 203
    none = toxicity.score_toxicity(frame, known.where("false")).collect()
    assert {r.score for r in none} == {0.5}


def test_several_forms_of_a_stem_tell_more_than_one_repeated(spark):
    # Made-up words: harmful texts use several forms of one stem, harmless ones repeat a single form.
    pick, forms = random.Random(6), ["grobal" + e for e in "a e i o u an en in on un ar er ir or ur".split()]
    rows = []
    for i in range(400):
        own = pick.sample(forms, 3) if i % 4 == 0 else [pick.choice(forms)] * 3 if i % 4 == 1 else []
        rows.append((i, " ".join([prose(pick, 30), *own]), "x", 1))
    known = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if i // 4 % 2], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, DOCS), known).collect()}
    assert [i for i in got if (got[i] >= toxicity.THRESHOLD) != (i % 4 == 0)] == []


def test_nearest_examples_are_exact():
    pick = np.random.default_rng(3)
    vectors = pick.random((500, 40)) * (pick.random((500, 40)) < 0.1)
    index = toxicity.ExampleIndex(list(range(500)), [i % 2 for i in range(500)], vectors, np.ones(40))
    terms = np.array([3, 8, 20])
    at, cosines = index.nearest(terms, np.array([1.0, 2.0, 1.0]))
    query = np.zeros(40)
    query[terms] = np.log1p([1.0, 2.0, 1.0])
    lengths = np.linalg.norm(vectors, axis=1)
    every = vectors @ query / np.where(lengths > 0, lengths, 1) / np.linalg.norm(query)
    assert cosines == pytest.approx(np.sort(every)[::-1][:15])
    assert every[index.ids[at]] == pytest.approx(cosines)


def test_quality_separates_held_out_texts(spark):
    pick, rows, labels = random.Random(1), [], []
    for i in range(240):
        text = prose(pick, pick.randrange(20, 90))
        rows.append((i, text if i % 3 else " ".join(w.upper() + "!!" for w in text.split()), "x", 1))
        labels += [(i, int(i % 3 > 0))] if i % 2 else []
    rows += [(900, None, "x", 1), (901, "", "x", 1), (902, "x", "x", 1)]
    frame = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([*labels, (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score_quality(frame, known).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.3) == (i % 3 > 0) for i in range(240))
    assert {r.score for r in quality.score_quality(frame, known.where("false")).collect()} == {0.5}
