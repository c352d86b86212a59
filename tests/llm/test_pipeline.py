"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from flowmill.llm.batches import materialize
from tests.llm.conftest import prose


def test_stages_pass_documents_on(spark, docs, empty):
    for table in (docs, empty):
        now = table
        for name, stage in corpus_pipeline.STAGES:
            after = materialize(stage(spark, now, ""), "pipeline-test")
            if name != "packing":
                assert after.columns == docs.columns and after.count() <= now.count()
                if table is docs and name in ("near_duplicates", "repeats"):
                    ids, before = ({r.doc_id for r in t.collect()} for t in (after, now))
                    assert len(ids & set(range(100, 112))) == 1 and ids & set(range(40)) == before & set(range(40)) != set()
                now = after
        assert (after.count() > 0) == (table is docs)


def test_different_texts_under_one_id_stay(spark):
    rows = [(1, prose(1, 200)), (1, prose(2, 200)), (1, prose(2, 200)), (2, prose(2, 200)), (3, prose(3, 200))]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], rows[1], rows[4]})
