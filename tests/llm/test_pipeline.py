"""The pipeline on small made-up documents."""

from collections import Counter

import corpus_pipeline
from tests.llm.test_operators import ODD, made_up_labels, texts


def test_pipeline(spark, tmp_path):
    labelled = made_up_labels()
    clean = ["the " + x for x in texts(3, 20)]
    rows = [(k, t, "en", "s", 1.0, "x") for k, t, _ in labelled]
    rows += [(1000 + k, t, "xx" if k < 2 * len(clean) else None, None, None, None) for k, t in enumerate(clean + clean + ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, accepted double, `a.b` string")
    docs = docs.selectExpr("*", "1 as _digest", "2 as _kept_id", "3 as row", "4 as digest", "5 as kept_id")  # names that the stages might use
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, y) for k, _, y in labelled], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert 0 < kept.count() < before.count(), name
        assert kept.exceptAll(before).isEmpty(), name
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {k for k, _, y in labelled if y}
    assert {k for k, _, y in labelled if not y} <= ids
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed if r.piece == 0) == Counter(ids)


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
