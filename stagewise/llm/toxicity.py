"""Toxicity scores by votes of the nearest labelled examples.

Terms that mark toxic texts are chosen from a bounded sample of labelled
documents. Every document becomes a TF-IDF vector over these terms, with document
frequencies from the whole corpus. The examples' vectors form an inverted index
whose postings are cut into blocks; a block's largest weight per term bounds the
cosine of any example in it. For each document blocks are scored in the order of
their bounds until no other block can hold a nearer example.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.examples import held_out, labelled_sample
from stagewise.llm.shared import LETTERS, checkpointed, documents
from stagewise.sources.tables import read_table

PER_CLASS = 2000
NEIGHBOURS = 15
BLOCK = 64
PRIOR_WEIGHT = 1.0
THRESHOLD = 0.7
# Terms must be more frequent in toxic texts by this many standard errors and by this factor (of odds).
CLEAR, FACTOR = 3.0, 8.0
# They must also occur in this share of them, which leaves out words of a few copied texts.
COMMON = 0.01


def term_counts(text: str | None) -> dict[str, int]:
    """How often a text has each word and each beginning of four and five letters, which inflected forms share.

    A word that occurs more than once is also a term of its own, and so is a beginning that several different words
    share: one mention and several differ in kind, not in degree. A word that a copied line repeats is one form.
    """
    counts: dict[str, int] = {}
    several = set()
    for word, n in Counter(LETTERS.findall((text or "").lower())).items():
        counts[word] = n
        if n > 1:
            several.add(word)
        if len(word) > 4:
            for stem in (word[:4] + "*", word[:5] + "*"):
                if stem in counts:
                    several.add(stem)
                counts[stem] = counts.get(stem, 0) + n
    return counts | {term + "+": counts[term] for term in several}


def choose_terms(examples: DataFrame) -> list[str]:
    """All terms that clearly mark the toxic texts of ``examples(text, example_label)``; the examples bound their number."""

    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["example_label"]):
                yield pd.DataFrame({"term": ["", *term_counts(text)]}).assign(label=label)  # "" counts documents

    seen = examples.select("text", "example_label").mapInPandas(distinct, "term string, label int")
    counts = checkpointed(seen.groupBy("term").agg(
        F.sum("label").cast("double").alias("pos"), F.sum(1 - F.col("label")).cast("double").alias("neg")))
    total = counts.where("term = ''").first()
    if total is None:
        return []
    logit = lambda k, n: F.log((F.col(k) + 0.5) / (n + 0.5 - F.col(k)))
    apart = logit("pos", total.pos) - logit("neg", total.neg)
    error = F.sqrt(1 / (F.col("pos") + 0.5) + 1 / (F.col("neg") + 0.5))
    share = F.col("pos") / max(total.pos, 1)
    best = counts.where((F.col("term") != "") & (apart >= CLEAR * error) & (apart >= float(np.log(FACTOR)))
                        & (share >= COMMON))
    return sorted(r.term for r in best.select("term").collect())


class ExampleIndex:
    """Inverted index of labelled TF-IDF vectors with the largest weight of each term in each block of examples."""

    def __init__(self, ids: list[int], labels: list[int], vectors: np.ndarray, idf: np.ndarray):
        order = np.lexsort((np.array(ids, np.int64), vectors.argmax(axis=1) if len(ids) else np.zeros(0)))
        self.ids = np.array(ids, np.int64)[order]
        self.labels = np.array(labels, float)[order]
        self.idf = idf
        lengths = np.linalg.norm(vectors * idf, axis=1, keepdims=True)
        weights = ((vectors * idf) / np.where(lengths > 0, lengths, 1))[order]
        self.postings = np.ascontiguousarray(weights.T)
        starts = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.postings, starts, axis=1) if len(ids) else np.zeros((len(idf), 0))
        # Examples without any term stand for all texts that share nothing with the others.
        plain = self.labels[lengths[order, 0] == 0]
        self.prior = float((plain.sum() + 0.5 * (len(plain) == 0)) / max(1, len(plain)))

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples that share a term, ties to the earlier position."""
        query = np.log1p(counts) * self.idf[terms]
        query = query / np.linalg.norm(query)
        bounds = query @ self.most[terms]
        at, cosines, least = np.zeros(0, int), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(at) == k and bounds[block] < least:
                break
            first = block * BLOCK
            scores = query @ self.postings[terms, first:first + BLOCK]
            hits = np.flatnonzero(scores > 0)
            at, cosines = np.concatenate((at, first + hits)), np.concatenate((cosines, scores[hits]))
            best = np.lexsort((at, -cosines))[:k]
            at, cosines = at[best], cosines[best]
            least = cosines[-1] if len(at) else 0.0
        return at, cosines

    def vote(self, terms: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """Share of toxic neighbours weighted by cosine and drawn towards the prior, and the neighbours' ids."""
        if not len(terms):
            return self.prior, []
        at, cosines = self.nearest(terms, counts)
        score = (cosines @ self.labels[at] + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT)
        return float(min(1.0, max(0.0, score))), self.ids[at].tolist()


def _vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id`` and the counts of ``terms`` in its text, as positions in the list and counts."""
    place = {t: i for i, t in enumerate(terms)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counts = term_counts(text)
                rows.append(sorted((place[t], counts[t]) for t in counts.keys() & place.keys()))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "terms": [[i for i, _ in r] for r in rows],
                                "counts": [[n for _, n in r] for r in rows]})

    return docs.select("doc_id", "text").mapInPandas(count, "doc_id long, terms array<int>, counts array<int>")


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Toxicity of every row of ``docs`` from ``labels(doc_id, toxic)``: ``doc_id, score, evidence``.

    ``score`` lies between 0 and 1 and ``evidence`` lists the nearest examples' ids, nearest first. Only ``text``
    is judged. Null and empty texts, and texts without any telling term, get the share of toxic examples among
    those without terms; without labels every score is 0.5. At most ``per_class`` documents of each class are
    learned from, so the index that every task receives is bounded. Repeated rows are each scored, an empty table
    gives no rows, and other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sample = F.broadcast(labelled_sample(labels, "toxic", per_class))
    terms = choose_terms(docs.join(sample, F.col("doc_id") == F.col("example_id")))
    vectors = checkpointed(_vectors(docs, terms))
    n = vectors.count()
    frequency = np.zeros(len(terms))
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[r.term] = r["count"]
    examples = vectors.join(sample, F.col("doc_id") == F.col("example_id")).dropDuplicates(["doc_id"]).collect()
    dense = np.zeros((len(examples), len(terms)))
    for row, example in zip(dense, examples):
        row[example.terms] = np.log1p(example.counts)
    index = ExampleIndex([e.doc_id for e in examples], [e.example_label for e in examples], dense,
                         np.log((n + 1) / (frequency + 1)) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = [shared.value.vote(np.asarray(t, int), np.asarray(c, float)) for t, c in zip(batch["terms"], batch["counts"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [s for s, _ in votes], "evidence": [e for _, e in votes]})

    return vectors.mapInPandas(vote, "doc_id long, score double, evidence array<long>")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents whose toxicity score reaches ``threshold``."""
    toxic = score_toxicity(docs, labels).where(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels outside the held-out third of the ids."""
    return read_table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table for toxicity; a third of the ids is held out from learning."""
    return score_toxicity(documents(spark, data_dir), learning_labels(spark, data_dir)).select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
