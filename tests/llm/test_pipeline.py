"""Test each stage of the corpus pipeline on the output of the previous stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from caseload.frames import create_literal_df
from caseload.scratch import spill
from tests.llm.corpora import TextGenerator, make_documents_df


def write_tables(spark, directory, rows, benchmark_text):
    make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    ).write.parquet(f"{directory}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, {"item_id": "long", "text": "string"}, [(1, benchmark_text)]
    )
    benchmark_df.write.parquet(f"{directory}/benchmark.parquet")


def test_each_stage_drops_or_redacts_expected_rows(spark, out):
    generator = TextGenerator(7)
    clean_rows = [(doc_id, generator.text(200)) for doc_id in range(70)]
    benchmark_text = generator.text(40)
    # The password is a dummy value for this test.
    secret_row = (
        70,
        f"{generator.text(90)} password=9c41e07b5ad2f8613b {generator.text(90)}",
    )
    low_quality_text = generator.text(99).replace(" ", "### ")
    expected_drops = {
        "quality_rules": [
            (100, None),
            (101, "short"),
            (102, low_quality_text),
            (None, "spam " * 99),
        ],
        "near_duplicates": [
            (103, clean_rows[1][1]),
            (104, generator.edited(clean_rows[2][1], 1)),
            clean_rows[3],
            (None, clean_rows[4][1]),
        ],
        "decontamination": [
            (105, f"{generator.text(99)} {benchmark_text}"),
            (5, f"{benchmark_text} {generator.text(99)}"),
        ],
        "secret_scan": [],
    }
    rows = [
        *clean_rows,
        secret_row,
        (None, generator.text(150)),
        *(row for stage_rows in expected_drops.values() for row in stage_rows),
    ]
    write_tables(spark, out, rows, benchmark_text)

    docs_df = spark.read.parquet(f"{out}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected_ids = [doc_id for doc_id, _ in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spill(stage(spark, docs_df, out), name)
        for doc_id, _ in expected_drops[name]:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert sorted(str(row.doc_id) for row in docs_df.collect()) == sorted(
            map(str, expected_ids)
        ), name

    redacted_row = docs_df.filter("doc_id = 70").first()
    assert "password=[SECRET] " in redacted_row.text and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, out).collect()
    } == set(expected_ids)


def test_downstream_stages_handle_empty_input(spark, out):
    write_tables(spark, out, [(1, None), (2, "too short")], None)
    assert corpus_pipeline.run(spark, out).count() == 0
