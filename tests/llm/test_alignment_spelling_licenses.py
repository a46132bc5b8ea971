"""Token alignment, spelling variants and license notices against plain versions, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stagewise.llm import alignment, licenses, spelling

SCHEMA = "doc_id long, text string, block string, pair int, word string, label string"
ODD = [None, "", " ", "Hello  world,\n\n it's 2024!", "naïve façade — 東京 🚀", "<|endoftext|> and <s> are text", "\x00\x1f\r\n\t ",
       "a" * 3000, "the of and " * 20000, "the same", "the same", "½ ﬁ ＡＢＣ", "-" * 700 + "x"]


def docs(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_LEVEL_FILE), os.path.join(folder, alignment.PIECE_FILE)


def plain_alignment(texts):
    """Links and groups as the definition reads, one token pair at a time, with the libraries' own token texts."""
    byte_level = Tokenizer.from_file(files()[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=files()[1])
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    found = []
    for text in texts:
        groups = []
        if text:
            a = byte_level.encode(" " + text, add_special_tokens=False).ids
            b = pieces.encode(text)
            a_bytes = [bytes(byte[c] for c in byte_level.id_to_token(i)) for i in a]
            b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
            if b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
                ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
                cuts = sorted(set(ends[0]) & set(ends[1]))
                groups = [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high])
                          for low, high in zip([0, *cuts], cuts)] if len(cuts) < 2000 else None
        found.append(groups)
    return found


def test_alignment_agrees_with_its_definition(spark):
    pick = random.Random(5)
    texts = ODD + ["".join(pick.choices(["the ", "an", "é", "東", " ", "\n", "st", "ing ", "1", "Ab"], k=pick.randrange(60))) for _ in range(120)]
    groups = plain_alignment(texts)
    long_ones = {i for i, g in enumerate(groups) if g is None}
    assert long_ones == {ODD.index("the of and " * 20000)}
    result = alignment.align_tokenizers(docs(spark, texts).repartition(5), *files())
    rows = {r.doc_id: r for r in result.collect()}
    assert len(rows) == len(texts) and rows[8].n_a >= 60000
    links = [Counter((x, y) for a, b in g or [] for x in a for y in b) for g in groups]
    held = Counter(pair for i, own in enumerate(links) for pair in own)
    for pair in {(a, b) for a, b in alignment_pairs(texts[8])}:
        held[pair] += 1
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for i, own in enumerate(groups):
        if i in long_ones:
            continue
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        expected = (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(links[i].values()),
            sum(n for pair, n in links[i].items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if written else "")
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == expected, texts[i][:80]


def alignment_pairs(text):
    """Pairs of ids linked in one long, regular text, from a short part that holds all of them."""
    (groups,) = plain_alignment([text[:1100]])
    return {(x, y) for a, b in groups for x in a for y in b}


def test_matrix_products_in_slices(monkeypatch):
    pick = np.random.default_rng(3)
    left, right = pick.integers(0, 3, (40, 30)), pick.integers(0, 3, (30, 20))
    sparse = lambda m: alignment.matrix(*np.nonzero(m), m[np.nonzero(m)], len(m))
    for terms in (1 << 20, 50):
        monkeypatch.setattr(alignment, "TERMS", terms)
        result = alignment.product(sparse(left), sparse(right))
        dense = np.zeros((40, 20), int)
        dense[result.row_of_each(), result.columns] = result.values
        assert (dense == left @ right).all()


def test_alignment_of_an_empty_table_and_rows_without_id(spark):
    assert alignment.align_tokenizers(docs(spark, ["x"]).limit(0), *files()).count() == 0
    rows = alignment.align_tokenizers(docs(spark, ["one", "one", None], [None, 2**60 + 1, None]), *files()).collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum) for r in rows) == [(0, 0, 0), (0, 1, 2), (2**60 + 1, 1, 2)]


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    out = {}
    for word, n in counts.items():
        around = sorted((-m, other) for other, m in counts.items() if near(word, other))
        form = around[0][1] if around and -around[0][0] >= 10 * n else None
        out[word] = (form, n, len(around), counts[form] if form else None)

    def root(word):
        return root(out[word][0]) if out[word][0] else word

    return {(w, form, root(w), n, n_near, form_n) for w, (form, n, n_near, form_n) in out.items()}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 32])
def test_variants_agree_with_comparing_all_words(spark, filter_bytes):
    pick = random.Random(8)
    words = ["".join(pick.choices("abé", k=pick.randrange(6, 10))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, k=40)) for _ in range(20)]
    # A chain of ever more frequent words, a very long word, equal letters in a row and signs that are no letters.
    texts += [("summers " * 300 + "summary " * 29 + "summaryy, " * 2 + "SUMMARYX÷"), "x" * 5000 + " " + "x" * 5001 + " ", "x" * 5000 + "!" + "x" * 5001,
              None, "", "Élevages élevages ÉLEVAGES Élevages", "balloon balloon baloon ballooon ballooon", "straße—straßen straßen 東京", "summaryx"]
    own = {tuple(r) for r in spelling.group_variants(docs(spark, texts).repartition(3), filter_bytes=filter_bytes).collect()}
    assert own == plain_variants(texts)


def test_roots_follow_forms_to_the_last(spark):
    steps = [(str(i), str(i + 1)) for i in range(9)] + [("a", "5")]
    assert {tuple(r) for r in spelling.roots(spark.createDataFrame(steps, "word string, root string")).collect()} == {
        (word, "9") for word, _ in steps}


def test_variants_of_an_empty_table(spark):
    assert spelling.group_variants(docs(spark, ["x"]).limit(0)).count() == 0


def plain_words(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def plain_licenses(text, notices):
    words = plain_words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    base = {label for _, label in places}
    more, best = set(), 0.0
    for label, notice in notices:
        own = set(plain_words(notice))
        step = max(8, 1 << (len(plain_words(notice)) - 1).bit_length())
        for i in range(0, len(words), step):
            part = len(own & set(words[i:i + 2 * step])) / len(own)
            if part >= 0.9:
                more.add(label)
                best = max(best, part)
    at = sorted(i for i, _ in places)
    return (len(words), len(at), at[0] if at else None, at[-1] if at else None, ",".join(sorted(base)),
            ",".join(sorted(base | more)), 1.0 if at else best)


def test_licenses_agree_with_comparing_all_blocks(spark):
    pick = random.Random(4)
    vocabulary = [w for _, notice in licenses.NOTICES for w in plain_words(notice)] + ["und", "été", "x1"]
    texts = ODD + [n for _, n in licenses.NOTICES] + [
        "Under the MIT License under the mit license", "UNDER THE MIT-LICENSE", "under the mit licenses", "cc by nc cc by nc",
        "x " * 40000 + "Apache License, Version 2" + " y" * 30000, "Kc by nc", "under the mİt license"]
    for _ in range(300):  # notices with a few words changed, between other words
        words = plain_words(pick.choice(licenses.NOTICES)[1])
        for _ in range(pick.randrange(4)):
            words[pick.randrange(len(words))] = pick.choice(vocabulary)
        texts.append(" ".join(pick.choices(vocabulary, k=pick.randrange(30)) + words + pick.choices(vocabulary, k=pick.randrange(30))))
    rows = licenses.scan_licenses(docs(spark, texts).repartition(4)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:] == plain_licenses(texts[r.doc_id], licenses.NOTICES), texts[r.doc_id][:200]


def test_licenses_of_repeated_rows_and_an_empty_table(spark):
    rows = docs(spark, ["Released under the MIT License", "none", "Released under the MIT License"], [None, None, 1])
    found = licenses.scan_licenses(rows.union(rows)).groupBy("doc_id", "labels").count().orderBy(F.col("doc_id").asc_nulls_first(), "labels")
    assert [tuple(r) for r in found.collect()] == [(None, "", 2), (None, "mit", 2), (1, "mit", 2)]
    assert licenses.scan_licenses(rows.limit(0)).count() == 0
