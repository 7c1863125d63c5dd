"""Tests for writing seekable token files and for full and filtered reads."""

import io
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException

from formbook.llm.seekable import CorruptFileError, TokenReader, TokenWriter
from formbook.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import EDGE_CASE_TEXTS, to_multiset, prose, build_texts_df

DOCUMENTS = [list(range(start, start + 40)) for start in (0, 70_000, 500)]


def build_small_token_file() -> bytearray:
    stream = io.BytesIO()
    writer = TokenWriter(stream, np.dtype("<u4"), frame_tokens=1)
    writer.add(
        pa.array([10, 20, None]), np.concatenate(DOCUMENTS), np.array([40, 40, 40])
    )
    writer.finish()
    return bytearray(stream.getvalue())


def read(content: bytearray, *positions: int) -> list[list[int]]:
    documents = TokenReader(pa.BufferReader(content)).documents(np.array(positions))
    return [token_ids.tolist() for token_ids in documents]


def test_round_trip_with_full_and_filtered_reads(
    spark, scattered, vocabulary, plain_ids, rng, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(prose(rng, rng.randrange(200)) for _ in range(150))]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [rows[20], (rows[21][0], "a second text"), (None, "no ID")]
    expected, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0], row[1])):
        token_ids = plain_ids(text)
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)

    output_dir = tmp_path / "token files"
    write_token_files(
        build_texts_df(spark, rows), str(output_dir), vocabulary, frame_tokens=500
    )
    files = sorted(output_dir.glob("*.zst"))
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(files) == 5
    assert np.frombuffer(decompressed, "<u2").astype("<u4").tobytes() == b"".join(
        r[3] for r in expected
    )

    # Simulate a partial file orphaned by a task attempt whose executor was lost.
    (output_dir / "tokens-00000000-lost.zst").write_bytes(compressed[:100])
    assert to_multiset(read_token_files(spark, str(output_dir))) == Counter(expected)
    selected_ids = [rows[0][0], rows[21][0], rows[99][0]]
    ids_df = spark.createDataFrame(
        [(n,) for n in (*selected_ids, *selected_ids, 5000, None)], "doc_id long"
    )
    actual_df = read_token_files(spark, str(output_dir), ids_df)
    assert to_multiset(actual_df) == Counter(
        row for row in expected if row[0] in selected_ids
    )


def test_filtered_read_prunes_files_by_id_range(
    spark, scattered, vocabulary, plain_ids, tmp_path
):
    rows = [
        (doc_id, f"text {doc_id}")
        for doc_id in (-(2**63), *range(0, 400, 2), 2**63 - 1)
    ]
    write_token_files(
        build_texts_df(spark, rows), str(tmp_path), vocabulary, frame_tokens=20
    )
    first, *middle, last = (
        spark.read.parquet(str(tmp_path / "manifest")).orderBy("file").collect()
    )
    assert middle and (first.first_id, last.last_id) == (rows[0][0], rows[-1][0])
    for entry in middle:
        (tmp_path / entry.file).write_bytes(b"spoiled for the test")

    selected_ids = {
        rows[0][0],
        *range(first.last_id + 2),
        *range(last.first_id - 1, 500),
        rows[-1][0],
    }
    ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in selected_ids], "doc_id long"
    )
    actual_df = read_token_files(spark, str(tmp_path), ids_df).select(
        "doc_id", "token_ids"
    )
    expected = [
        (n, np.array(plain_ids(text), "<u4").tobytes())
        for n, text in rows
        if n in selected_ids
    ]
    assert to_multiset(actual_df) == Counter(expected)
    unknown_ids_df = spark.createDataFrame([(1,)], "doc_id long")
    assert read_token_files(spark, str(tmp_path), unknown_ids_df).collect() == []


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, vocabulary, tmp_path):
    write_token_files(build_texts_df(spark, []), str(tmp_path), vocabulary)
    with pytest.raises(AnalysisException):
        write_token_files(
            build_texts_df(spark, [(1, "late")]), str(tmp_path), vocabulary
        )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        read_token_files(spark, str(tmp_path), spark.range(3).toDF("doc_id")).collect()
        == []
    )


@pytest.mark.parametrize("at", [0, 25])
def test_corrupt_frame_affects_only_its_own_documents(at):
    content = build_small_token_file()
    content[at] ^= 1
    assert read(content, 1, 2) == DOCUMENTS[1:]
    with pytest.raises(CorruptFileError):
        read(content, 0)


@pytest.mark.parametrize("from_end", [1, 46, 70])
def test_detects_corrupt_footer_checksum_or_index(from_end):
    content = build_small_token_file()
    content[-from_end] ^= 1
    with pytest.raises(CorruptFileError):
        read(content, 0, 1, 2)


@pytest.mark.parametrize("length", [0, 5, -3])
def test_detects_truncated_file(length):
    with pytest.raises(CorruptFileError):
        read(build_small_token_file()[:length], 0)
