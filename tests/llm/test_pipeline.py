"""The corpus pipeline keeps clean documents and returns packed pieces."""

import corpus_pipeline
from txnpulse.llm.shared_tables import written

from .corpus import SCHEMA, odd_documents


def test_stages_pass_documents_on(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == before.dtypes, name
        assert 0 < after.count() <= docs.count(), name
        docs = written(after, "stage")
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("sum(length) > 4096").count() == 0
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_stages_keep_odd_rows_and_columns_of_any_name(spark, data_dir):
    folder, rows = f"{data_dir}/sf0.01", odd_documents(7)
    names = ["score", "spans", "n_words", "item_ids", "near_item_ids", "removed_lines", "kept", "component_id", "a.b"]
    docs = spark.createDataFrame([(*r, *(f"{name} {r[0]}" for name in names)) for r in rows], SCHEMA + "".join(f", `{name}` string" for name in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        assert all(row[column] == f"{column} {row.doc_id}" for row in kept.collect() for column in names), name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert corpus_pipeline.pack_sequences(spark, docs, folder).count() >= len(rows)
