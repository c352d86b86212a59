"""From raw documents to packed training windows, stage by stage.

    spark-submit --py-files flowmill.zip corpus_pipeline.py <table-folder> <output-folder>

Every stage takes a session, the documents that the stage before kept and the
table folder.  Its result is written as Parquet and read again for the next one.
All stages but the last return the columns of ``documents``.  Null and empty
texts are rejected by the first stage; an empty table passes through all stages.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm import language, packing, rules, simhash, spans
from flowmill.llm.batches import free_names, materialize
from flowmill.sources.tables import load

#: Least probability of a document's language.
LANGUAGE_SCORE = 0.5


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is told; ``lang`` stays as it was."""
    found = language.identify(docs, language.fit(docs, F.lit(True)))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE)).select(docs.columns)


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return rules.apply_rules(docs).where("kept").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without an id are kept, as nothing tells them from each other.
    Rows are told apart by id and text, so different texts under one id each stay.
    """
    row_key, = free_names(docs, "row_key")
    rows = docs.withColumn(row_key, F.xxhash64("doc_id", "text"))
    known = rows.where("doc_id is not null")
    groups = simhash.near_duplicates(rows, row_key).select(F.col("doc_id").alias(row_key), "component_id").distinct()
    first = (groups.join(known.select(row_key, "doc_id").distinct(), row_key).groupBy("component_id")
             .agg(F.min(F.struct("doc_id", row_key)).alias("first")).select(f"first.{row_key}"))
    known = known.join(first, row_key, "left_semi").dropDuplicates([row_key])
    return known.select(docs.columns).unionByName(docs.where("doc_id is null"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays."""
    found = spans.remove_repeats(docs).select(docs.columns)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identified),
    ("rules", passing_rules),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs


if __name__ == "__main__":
    from flowmill.session import build_session

    run(build_session(app="corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
