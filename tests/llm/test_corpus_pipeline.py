"""The corpus pipeline stage by stage: what each keeps, and that nothing gets lost on the way to the ids."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest

import corpus_pipeline
from zonecast.llm.tables import saved


def test_stages_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, kept = docs.columns, [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(saved(stage(spark, kept[-1], odd), name.replace(" ", "-")))
    start, known, single, cut, mixed, ids = ([r.asDict() for r in table.collect()] for table in kept)
    assert all(table.columns == columns for table in kept[:-1])
    known_ids = {r["doc_id"] for r in known}
    assert all(r["doc_id"] in known_ids for r in start if r["text"] and len(r["text"].split()) >= 50)
    assert len({r["text"] for r in single}) == len(single) < len(known)
    assert {r["doc_id"] for r in cut} <= {r["doc_id"] for r in single}
    assert {r["doc_id"] for r in mixed} <= {r["doc_id"] for r in cut} and len(mixed) > len(cut) / 4
    assert {r["doc_id"]: r["decoded_sha256"] for r in ids} == {r["doc_id"]: sha256(r["text"].encode()).hexdigest() for r in mixed}


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", ["identify languages", "drop near-duplicates", "cut repeated passages", "encode texts"])
def test_long_texts_reach_workers_in_small_batches(spark, name):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    few = spark.createDataFrame([(1, "one short text", "en", "web", 14)], "doc_id long, text string, lang string, source string, n_chars long")
    assert dict(corpus_pipeline.STAGES)[name](spark, few, "").count() == 1

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    long = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('words ', 2000) AS text")
    got = [r.size for r in long.mapInArrow(sizes, "size long").collect()]
    assert sum(got) > 36_000_000 and max(got) < 5_000_000


def test_tasks_that_decode_hold_one_worker(spark, odd):
    coded = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{odd}/documents.parquet"), odd)
    assert coded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
