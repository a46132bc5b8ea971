"""Quality scores by votes of the nearest labelled documents in a latent semantic space.

A text's terms are sequences of three character classes (letters, capitals,
digits, white space, marks) and its repeated words; they describe how a text is
written, whatever its language. Their TF-IDF vectors, with document frequencies
from the whole corpus, are reduced by a singular value decomposition of a bounded
sample of labelled documents. The sample's vectors go to every task, where exact
cosines with all of them are computed for blocks of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm.examples import held_out, labelled_sample
from stagewise.llm.shared import checkpointed, documents
from stagewise.sources.tables import read_table

PER_CLASS = 2000
RANK = 48
NEIGHBOURS = 15
BLOCK_DOCS = 1024
THRESHOLD = 0.3

# Classes of bytes: 0 marks, 1 letters (and all bytes beyond ASCII), 2 capitals, 3 digits, 4 blanks, 5 line ends,
# 6 marks that end or join parts of a sentence, 7 brackets and signs of markup.
CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in ((1, bytes(range(97, 123)) + bytes(range(128, 256))), (2, bytes(range(65, 91))), (3, b"0123456789"),
                       (4, b" \t"), (5, b"\n\r"), (6, b".,;:'-"), (7, b"<>[]{}()|/\\=")):
    CLASSES[list(_bytes)] = _class
N_TERMS = 8**3 + 2


def term_vector(text: str | None) -> np.ndarray:
    """Logarithmic counts of the text's class sequences, of words equal to the one before, and of words seen before."""
    data = (text or "").encode()
    words = data.split()
    codes = CLASSES[np.frombuffer(data, np.uint8)].astype(np.int16)
    counts = np.bincount(codes[:-2] * 64 + codes[1:-1] * 8 + codes[2:], minlength=N_TERMS) if len(codes) > 2 else np.zeros(N_TERMS)
    counts[-2] = sum(map(bytes.__eq__, words, words[1:]))
    counts[-1] = len(words) - len(set(words))
    return np.log1p(counts)


class QualityModel:
    """Labelled vectors in the latent space, and the projection into it."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, frequency: np.ndarray, n_docs: int):
        self.idf = np.log((n_docs + 1) / (frequency + 1)) + 0.1
        unit = self._unit(vectors * self.idf)
        _, directions = np.linalg.eigh(unit.T @ unit)
        self.directions = directions[:, ::-1][:, :RANK]
        self.examples = self._unit(unit @ self.directions)
        self.labels = labels.astype(float)

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(rows, axis=1, keepdims=True)
        return rows / np.where(lengths > 0, lengths, 1)

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Share of good documents among the nearest ones, weighted by how near they are."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        cosines = self._unit(self._unit(vectors * self.idf) @ self.directions) @ self.examples.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 4 + 1e-9
        return (weights * self.labels[nearest]).sum(axis=1) / weights.sum(axis=1)


def _gather(docs: DataFrame) -> DataFrame:
    """One pass over the corpus: document frequencies, one row per task, and the labelled documents' vectors."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequency, n = np.zeros(N_TERMS), 0
        for batch in batches:
            for example, label, text in zip(batch["example_id"], batch["example_label"], batch["text"]):
                vector = term_vector(text)
                frequency += vector > 0
                n += 1
                if not pd.isna(label):
                    yield pd.DataFrame({"example": [int(example)], "label": [int(label)], "vector": [vector], "n": [0]})
        yield pd.DataFrame({"example": [-1], "label": [-1], "vector": [frequency], "n": [n]})

    return docs.mapInPandas(gather, "example long, label int, vector array<double>, n long")


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> QualityModel:
    """Learn from at most ``per_class`` documents of each class in ``labels(doc_id, quality)``."""
    sample = F.broadcast(labelled_sample(labels, "quality", per_class))
    seen = checkpointed(_gather(docs.join(sample, F.col("doc_id") == F.col("example_id"), "left").select("example_id", "example_label", "text")))
    counts = seen.where("label = -1")
    frequency = np.zeros(N_TERMS)
    for r in counts.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        frequency[r.pos] = r.n
    n_docs = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    examples = seen.where("label >= 0").dropDuplicates(["example"]).orderBy("example").collect()
    vectors = np.array([e.vector for e in examples]).reshape(-1, N_TERMS)
    return QualityModel(vectors, np.array([e.label for e in examples]), frequency, n_docs)


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Quality of every row of ``docs``, from its ``text`` alone: ``doc_id, score`` between 0 and 1.

    Null and empty texts have no terms; their score is that of examples equally far from everything. Without any
    labels the score is 0.5. Other columns are ignored, repeated rows are each scored, and an empty
    table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels, per_class))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), BLOCK_DOCS):
                part = batch.iloc[i:i + BLOCK_DOCS]
                scores = model.value.score(np.array([term_vector(t) for t in part["text"]]))
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "score": np.clip(scores, 0, 1)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole documents table for quality; a fifth of the ids is held out from learning."""
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 5, 0))
    return score_quality(documents(spark, data_dir), labels).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
