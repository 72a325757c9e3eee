"""All stages over a small corpus made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm.pieces import decode, model_path


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n: " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ne"], k=rng.randint(1, 4))) for _ in range(n))
    question, passage, good = prose(40), prose(60), prose(200)
    texts = {i: prose(rng.randint(30, 200)) for i in range(100)}
    texts |= {i: "BUY### NOW!!! " * 40 + prose(20) for i in range(100, 150)}
    texts |= {200: good, 201: good, 202: prose(80) + passage, 203: prose(80) + passage, 204: prose(50) + " " + question + " " + prose(50), 205: None, 206: ""}
    spark.createDataFrame([(i, t, "xx", "s", None) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in texts if i < 150 and i % 2], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).withColumn("text", decode(F.col("token_ids"), model_path()))
    got = {r.doc_id: r.text for r in out.collect()}
    assert not set(got) & {*range(100, 150), 201, 204}
    assert set(range(100)) | {200, 202, 203} <= set(got)
    assert got[200] == good and got[202] == texts[202] and got[203] == texts[203][: -len(passage)]
