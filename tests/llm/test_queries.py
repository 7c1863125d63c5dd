"""End-to-end tests for the named corpus queries on a full data directory."""

import zlib

import numpy as np
import pytest

from formbook.llm import queries
from tests.comparing import assert_same_rows, run_sql_definition


@pytest.mark.parametrize(
    "name", ["filter_interactions", "exact_copies", "negative_triples"]
)
def test_queries_match_sql_definitions(spark, medium_dir, name):
    expected = run_sql_definition(medium_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)


EXPECTED_SCHEMAS = {
    "fingerprint_classes": "doc_id long, fingerprint long, n_links long, component_id long",
    "page_texts": "page_id long, url string, text string, n_chars long",
    "document_languages": "doc_id long, held_out boolean, lang_pred string, score double",
    "embedding_duplicates": "vec_id long, n_links long, component_id long, kept boolean",
    "shingle_duplicates": "doc_id long, n_shingles long, component_id long",
    "secret_spans": (
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
        "n_live long, n_example long"
    ),
    "personal_data_spans": (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "spans string, top_score double"
    ),
    "source_mix": (
        "doc_id long, size long, source_size long, target double, taken long, source string, "
        "slots string"
    ),
}
TABLES_BY_ID_COLUMN = {
    "doc_id": "documents",
    "page_id": "pages",
    "vec_id": "embeddings",
}


def format_schema(df) -> str:
    return ", ".join(f"{field.name} {field.dataType.typeName()}" for field in df.schema)


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def document_ids(spark, small_dir, plain_ids) -> dict[int, list[int]]:
    docs = sorted(queries.read_corpus(spark, small_dir).collect())
    return {row.doc_id: plain_ids(row.text) for row in docs}


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_reports_have_expected_schema_and_one_row_per_input_row(spark, small_dir, name):
    report_df = getattr(queries, name)(spark, small_dir)
    key = report_df.columns[0]
    input_df = queries.read_corpus(spark, small_dir, TABLES_BY_ID_COLUMN[key])
    assert format_schema(report_df) == EXPECTED_SCHEMAS[name]
    assert sorted(row[0] for row in report_df.collect()) == sorted(
        row[key] for row in input_df.collect()
    )


def test_packed_piece_checksums_match_token_ids(spark, small_dir, document_ids):
    pieces_df = queries.packed_pieces(spark, small_dir)
    assert format_schema(pieces_df) == (
        "doc_id long, piece integer, start long, length long, ids_crc32 long, sequence_id long, "
        "offset long"
    )
    actual = pieces_df.collect()
    assert sum(row.length for row in actual) == sum(map(len, document_ids.values()))
    for row in actual:
        assert row.ids_crc32 == checksum(
            document_ids[row.doc_id][row.start :][: row.length]
        )


def test_token_index_checksums_match_full_documents(spark, small_dir, document_ids):
    index_df = queries.token_file_index(spark, small_dir)
    expected = []
    offset = 0
    for doc_id, token_ids in document_ids.items():
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert (
        format_schema(index_df)
        == "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
    assert sorted(map(tuple, index_df.collect())) == expected
