"""End-to-end tests for the corpus queries and pipeline."""

import html
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skytally.llm import queries
from skytally.llm.__main__ import main
from skytally.sources.tables import table_path
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    synthetic_language_text,
    with_clashing_columns,
)
from tests.support import assert_same_result, table

STATED_IN_SQL = [
    (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
    (queries.url_verdicts, queries.URL_VERDICTS_SQL),
    (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), STATED_IN_SQL, ids=["copies", "urls", "vectors"]
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    edge_case_dir = data_root / "odd"
    data_dir = str(edge_case_dir if edge_case_dir.exists() else data_root / "sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        assert_same_result(query(spark, data_dir), pa.table(connection.sql(sql)))


def test_main_texts_extracts_article_content(spark, medium_data):
    actual = collect_by_id(queries.main_texts(spark, medium_data), "page_id")
    for page in spark.read.parquet(table_path(medium_data, "pages")).collect():
        article = re.search("(?s)<article>(.*)</article>", page.html)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))


def test_predicts_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs = spark.read.parquet(table_path(medium_data, "documents"))
    labels = {row.doc_id: row.lang for row in docs.collect()}
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = F.when(F.col("doc_id").isin(held_out), "leaked").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    predictions = collect_by_id(queries.document_languages(spark, str(tmp_path)))
    assert sorted(
        doc_id for doc_id in labels if predictions[doc_id].held_out
    ) == sorted(held_out)
    assert sum(predictions[i].lang_pred == labels[i] for i in held_out) >= 0.98 * len(
        held_out
    )


def test_cli_writes_output(spark, medium_data, output):
    main(["drop-boilerplate", "--data", medium_data, "--output", output])
    pages = spark.read.parquet(output).collect()
    assert len(pages) == spark.read.parquet(table_path(medium_data, "pages")).count()
    assert (
        0
        < sum(page.n_dropped for page in pages)
        < sum(page.n_lines for page in pages) / 2
    )


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    texts = {n: synthetic_language_text(n % 2, n, 300) for n in range(60)}
    texts |= {
        100: None,
        101: "1 2 3",
        102: texts[2],
        104: apply_random_edits(texts[4], 1, 2),
    }
    texts[106] = synthetic_language_text(0, 106, 5000)
    rows = [
        (n, text, "ab"[n % 2], (None, "x", "y")[n % 3], None)
        for n, text in texts.items()
    ]
    docs = with_clashing_columns(
        table(spark, [*rows, rows[9], (None, *rows[8][1:])], DOCUMENTS_SCHEMA)
    )
    columns, stage_id_counts = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_id_counts.append(
            Counter(row.doc_id for row in docs.collect() if row.piece in ("extra", 0))
        )
    identified, exact_deduped, near_deduped, mixed, packed = stage_id_counts
    assert identified.keys() == {*texts, None} - {100, 101}
    assert exact_deduped == Counter(texts.keys() - {100, 101, 2})
    assert near_deduped == exact_deduped - Counter([104])
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}
    assert packed == mixed


def test_pipeline_handles_empty_table(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
