"""The whole preparation of a small corpus; all texts, labels and the credential in them are made up."""

import random

import corpus_pipeline


def test_stages_take_effect_one_after_another(spark, scratch):
    pick = random.Random(3)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randrange(3, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    texts = {i: prose(60) + (" you nitwit, nitwits and dullards" if i % 4 == 0 else "") for i in range(400)}
    copied, long, secret = 401, 403, "made0up1secret2value"
    texts |= {copied: texts[1], long: prose(30000), 405: f"{prose(40)} password={secret} {prose(40)}", 406: None, 407: ""}
    rows = [(i, t, "en", None if i == 407 else "web") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")

    out = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(out["doc_id"])
    assert not kept & set(range(0, 400, 4)) and len(kept & {1, copied}) == 1
    # All clean text goes on, since the mix takes one and a half times the words that are there.
    clean = {i for i in range(400) if i % 4} - {1}
    assert len(clean - kept) < 0.05 * len(clean)
    assert 1 <= out["doc_id"].value_counts().max() <= 2
    decoded = b" ".join(out["decoded"]).decode()
    assert secret not in decoded and texts[2] in decoded
