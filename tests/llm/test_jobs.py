"""Every corpus job on small made-up tables, with extra columns, and on empty ones."""

import random
import zlib

import pytest

from climaframe.llm import jobs
from tests.llm.test_operators import ODD, made_up_labels, texts

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long, score double, host string",
          "labels": "doc_id long, quality int, toxic int, text string",
          "pages": "page_id long, url string, html string, label string",
          "embeddings": "vec_id long, embedding array<float>, label int, score double",
          "benchmark": "item_id long, text string, doc_id long"}
COLUMNS = {
    "document_languages": "doc_id page_id language probability kept", "page_texts": "page_id url text n_chars",
    "toxicity_scores": "doc_id held_out score predicted", "exact_copies": "doc_id keep_id group_size kept text_sha256",
    "url_verdicts": "page_id host path rule verdict", "near_copies": "doc_id n_shingles component_id",
    "quality_verdicts": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "packed_sequences": "doc_id piece start length ids_crc32 sequence_id offset", "stored_tokens": "doc_id start n_tokens ids_crc32",
    "sharded_documents": "doc_id size text_crc32 law shard slot grown_shard", "sentence_pieces": "doc_id",
    "mined_negatives": "anchor_id positive_id rank negative_id positive_score negative_score",
    "ranked_documents": "item_id rank doc_id score"}
#: Jobs that return one row for each document.
WHOLE = ["toxicity_scores", "exact_copies", "near_copies", "quality_verdicts", "stored_tokens", "sharded_documents", "sentence_pieces"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> dict[str, str]:
    rng = random.Random(2)
    labelled = made_up_labels()
    documents = [(k, text, "en", "s", 1, 0.5, "h") for k, text, _ in labelled]
    documents += [(1000 + k, text, rng.choice(["en", None]), None, None, None, None) for k, text in enumerate(ODD + texts(4, 20))]
    rows = {"documents": documents, "labels": [(k, None, y, "x") for k, _, y in labelled],
            "pages": [(k, f"http://h{k % 3}.example.{'com' if k % 2 else 'net'}/{'de' if k % 5 else 'en'}/{k}",
                       f"<html lang=en><p>caf&eacute; {k} and more text", "x") for k in range(60)] + [(60, None, None, None)],
            "embeddings": [(k, [rng.gauss(k % 3, 1) for _ in range(8)], k % 3, 0.0) for k in range(301)] + [(301, None, 1, 0.0)],
            "benchmark": [(k, text, 0) for k, text in enumerate([None, "", documents[3][1], documents[-1][1]])]}
    folders = {"full": str(tmp_path_factory.mktemp("corpus")), "empty": str(tmp_path_factory.mktemp("empty-corpus"))}
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).write.parquet(f"{folders['full']}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{folders['empty']}/{name}.parquet")
    return folders


@pytest.mark.parametrize("job", COLUMNS)
def test_job(spark, corpus, job):
    found = getattr(jobs, job)(spark, corpus["full"])
    assert set(COLUMNS[job].split()) <= set(found.columns)
    rows = found.collect()
    assert rows
    if job in WHOLE:
        ids = [r.doc_id for r in spark.read.parquet(f"{corpus['full']}/documents.parquet").select("doc_id").collect()]
        assert sorted(r.doc_id for r in rows) == sorted(ids)
    if job == "toxicity_scores":
        assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
                   and r.predicted == (r.score >= 0.5) for r in rows)
    assert getattr(jobs, job)(spark, corpus["empty"]).count() == 0


def test_held_out_labels_change_no_score(spark, corpus, tmp_path):
    documents = spark.read.parquet(f"{corpus['full']}/documents.parquet")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{corpus['full']}/labels.parquet")
    labels.selectExpr("doc_id", "if(crc32(cast(cast(doc_id as string) as binary)) % 5 = 0, 1 - toxic, toxic) as toxic").write.parquet(
        f"{tmp_path}/labels.parquet")
    scores = [{r.doc_id: r.score for r in jobs.toxicity_scores(spark, folder).collect()} for folder in (corpus["full"], str(tmp_path))]
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
