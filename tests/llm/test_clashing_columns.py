"""Tables with columns named like the operators' own, and empty ones; texts and labels are made up."""

import pytest

from stagewise.llm import mixing, quality, toxicity


@pytest.mark.parametrize("score, label", [(toxicity.score_toxicity, "toxic"), (quality.score_quality, "quality")])
def test_other_columns_are_ignored_and_empty_tables_stay_empty(spark, score, label):
    rows = [(i, "good plain words here" if i % 2 else "zzz zzz bad bad", i, 1) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, example_id long, example_label int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)], f"doc_id long, {label} int")
    plain, more = ({r.doc_id: r.score for r in score(d, labels).collect()} for d in (docs.select("doc_id", "text"), docs))
    assert plain == more and len(more) == 20 and all(0 <= s <= 1 for s in more.values())
    assert score(docs.limit(0), labels).count() == 0


def test_the_mix_keeps_every_column(spark):
    names = ["_id", "_places", "_place", "id", "places", "place", "key", "row", "slot", "taken", "size"]
    rows = [(i, "some plain words " * (i % 5), "ab"[i % 2], *range(len(names))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    plain, more = mixing.mixed_documents(docs.select("doc_id", "text", "source")), mixing.mixed_documents(docs)
    assert more.columns == docs.columns and set(map(tuple, more.collect())) <= set(rows)
    assert [r.doc_id for r in more.collect()] == [r.doc_id for r in plain.collect()]
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
