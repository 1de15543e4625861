import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n))
    passage, copied = text(40), text(80)
    rows = [(i, text(60), "en", "s", "extra") for i in range(30)]
    rows += [(40, f"{text(20)} {passage}", "en", "s", None), (41, copied, None, "s", None), (42, copied, "en", None, None),
             (42, copied, "en", None, None), (43, "12 34", "en", "s", None), (44, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, item_id string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "piece_ids"]
    assert sorted(r.doc_id for r in found.collect()) == [*range(30), 41]
    empty = docs.where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
