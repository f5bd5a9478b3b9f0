"""The corpus pipeline over small rows that the test makes up: odd ones, and one case for each stage."""

import random

import corpus_pipeline
from pyspark.sql import functions as F
from test_collections import words
from test_texts import ODD, documents


def written(spark, folder, texts, items, extra):
    """The three input tables in a new folder; quality labels follow what the texts look like."""
    docs = documents(spark, texts).unionByName(documents(spark, [texts[0]]))  # a repeated row
    docs = docs.unionByName(documents(spark, [None]).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema)))
    for name in extra:
        docs = docs.withColumn(name, F.lit("an own column"))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("!!" not in (t or "!!")), 0) for i, t in enumerate(texts)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_its_cases_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(11)
    prose = lambda n: " ".join(words(rng, n)).capitalize() + "."
    clean = [prose(120) for _ in range(60)]
    noisy = [" !! ".join(prose(60).upper().split()) + "!!" for _ in range(60)]
    copy, passage, question = clean[3] + " More.", prose(80), prose(15)
    cases = [copy, f"{prose(100)} {passage}", f"{prose(100)} {passage}", f"{prose(60)} {question} {prose(60)}"]
    texts = [*clean, *noisy, *cases, *ODD]
    # Names that the stages' own tables use.
    extra = ["id", "first", "class_id", "score", "start", "hits", "label", "segment", "spans"]
    written(spark, f"{tmp_path}", texts, [("q1", question), ("q2", None), (None, "")], extra)

    docs, kept = corpus_pipeline.table(spark, f"{tmp_path}", "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = corpus_pipeline.stored(stage(spark, docs, f"{tmp_path}"), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    first, near, cut, last = kept.values()
    assert set(range(60)) <= set(first) and not set(range(60, 120)) & set(first)
    assert set(first) - set(near) == {120}
    assert passage[:-1] in cut[121] and passage[:-1] not in cut[122] and cut[122]
    assert set(cut) - set(last) == {123} and set(range(60)) <= set(last)
    assert all(last[i] == clean[i] for i in range(60))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{tmp_path}")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(last)


def test_empty_tables_give_no_sequences(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}").count() == 0
