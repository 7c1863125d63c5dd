"""Store a tokenized corpus as a folder of seekable, compressed files sorted by ``doc_id``.

Every task attempt writes to a unique file name, and the folder's ``manifest``, a Parquet table,
lists the files of the attempts that Spark committed, each with its ID range. A lost executor or a
speculative task may leave an orphaned file, but cannot corrupt the corpus. The folder must be
on a file system that both Spark and PyArrow can reach from the executors.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.batches import (
    Batches,
    to_binary_array,
    expand_counts,
    resolve_file_system,
    map_batches,
    lengths_to_offsets,
    slice_by_weight,
)
from formbook.llm.running import with_prefix_sums
from formbook.llm.seekable import TokenReader, TokenWriter
from formbook.llm.tokenizing import Vocabulary
from formbook.storage.files import Folder

_MANIFEST_SCHEMA = "file string, n_tokens long, first_id long, last_id long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, frame_tokens: int = 16_384
) -> None:
    """Tokenize each row's ``text`` into one file per shuffle partition, sorted by ``doc_id``.

    Fetching one document reads a frame of about ``frame_tokens`` tokens; use 1 for a frame per
    document. A null or empty text is stored as just the end ID, and a text longer than a frame is
    stored unsplit in a larger frame. Rows with duplicate IDs are all written, ordered by text, and
    null IDs sort last. Other columns are ignored. Empty input produces an empty corpus. Fails if
    ``folder`` already contains a corpus.
    """
    uri = Folder(docs.sparkSession, folder).uri

    def write_partition(batches: Batches) -> Batches:
        encoded = vocabulary.encode(batches)
        if (first_batch := next(encoded, None)) is None:
            return
        fs, path = resolve_file_system(uri)
        fs.create_dir(path)
        name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
        first_id, last_id, total_tokens = None, None, 0
        with fs.open_output_stream(f"{path}/{name}", compression=None) as stream:
            writer = TokenWriter(stream, vocabulary.id_type, frame_tokens)
            for doc_ids, token_ids, counts in chain([first_batch], encoded):
                writer.add(doc_ids, token_ids, counts)
                total_tokens += len(token_ids)
                if len(non_null_ids := doc_ids.drop_null()):
                    first_id = non_null_ids[0].as_py() if first_id is None else first_id
                    last_id = non_null_ids[-1].as_py()
            writer.finish()
        stats = {"n_tokens": total_tokens, "first_id": first_id, "last_id": last_id}
        columns = {
            column: pa.array([value], pa.int64()) for column, value in stats.items()
        }
        yield pa.record_batch({"file": [name], **columns})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sort_key = F.asc_nulls_last("doc_id")
    sorted_docs = texts.repartitionByRange(sort_key).sortWithinPartitions(
        sort_key, "text"
    )
    map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all documents in a corpus, or only those whose ``doc_id`` is in ``requested_ids``.

    Returns ``doc_id``, ``start`` (the token offset within the whole corpus), ``n_tokens`` and
    ``token_ids`` (little-endian unsigned 32-bit). Only files whose range contains a requested ID
    are opened, and only the frames that hold these documents are read and verified. Null and
    unknown IDs in ``requested_ids`` match nothing, and repeated IDs are deduplicated.
    """
    uri = Folder(spark, folder).uri
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = with_prefix_sums(manifest, ["file"], start=F.col("n_tokens"))
    # Each row is far more work than its size suggests, so Spark mustn't coalesce by size.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read_all(batches: Batches) -> Batches:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_token_file(uri, entry["file"]) as reader:
                yield from _documents(
                    reader, entry["start"], np.arange(len(reader.doc_ids))
                )

    def read_requested(batches: Batches) -> Batches:
        chunks = (chunk for batch in batches for chunk in _split_by_file(batch))
        for name, file_chunks in groupby(
            chunks, lambda chunk: chunk["file"][0].as_py()
        ):
            with _open_token_file(uri, name) as reader:
                stored_ids = reader.doc_ids.drop_null().to_numpy()
                for chunk in file_chunks:
                    positions = _find_id_positions(
                        stored_ids, chunk["doc_id"].to_numpy()
                    )
                    yield from _documents(reader, chunk["start"][0].as_py(), positions)

    if requested_ids is None:
        return map_batches(files.repartition(partitions), read_all, _DOCUMENTS_SCHEMA)
    requests = _with_containing_file(requested_ids, files).repartition(
        partitions, "file"
    )
    return map_batches(
        requests.sortWithinPartitions("doc_id"), read_requested, _DOCUMENTS_SCHEMA
    )


def _with_containing_file(requested_ids: DataFrame, files: DataFrame) -> DataFrame:
    """Join each distinct ``doc_id`` to the file whose range contains it, dropping unmatched IDs.

    Collects and broadcasts one row per file, bounded by the writer's shuffle partition count.
    """
    ranges = files.select("first_id", "last_id").dropna().collect()
    min_ids, max_ids = np.array(sorted(ranges), np.int64).reshape(-1, 2).T.copy()

    def match_ranges(batches: Batches) -> Batches:
        for ids in (batch["doc_id"].to_numpy() for batch in batches):
            file_indices = np.searchsorted(max_ids, ids)
            mask = np.searchsorted(min_ids, ids, side="right") > file_indices
            yield pa.record_batch(
                {"doc_id": ids[mask], "first_id": min_ids[file_indices[mask]]}
            )

    distinct_ids = (
        requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    )
    matched_ids = map_batches(distinct_ids, match_ranges, "doc_id long, first_id long")
    return matched_ids.join(
        F.broadcast(files.select("first_id", "file", "start")), "first_id"
    )


def _split_by_file(requests: pa.RecordBatch) -> Batches:
    """Split requests, which must be sorted by ID, into one batch per file."""
    _, starts = np.unique(requests["first_id"].to_numpy(), return_index=True)
    return (
        requests[start:stop]
        for start, stop in pairwise([*starts.tolist(), len(requests)])
    )


def _find_id_positions(stored_ids: np.ndarray, requested_ids: np.ndarray) -> np.ndarray:
    """Return every position of each requested ID in ``stored_ids``. Both must be ascending."""
    starts = np.searchsorted(stored_ids, requested_ids)
    rows, offsets = expand_counts(
        np.searchsorted(stored_ids, requested_ids, side="right") - starts
    )
    return starts[rows] + offsets


@contextmanager
def _open_token_file(uri: str, name: str) -> Iterator[TokenReader]:
    fs, path = resolve_file_system(uri)
    with fs.open_input_file(f"{path}/{name}") as file:
        yield TokenReader(file)


def _documents(reader: TokenReader, file_start: int, positions: np.ndarray) -> Batches:
    if not len(positions):
        return
    counts = reader.offsets[positions + 1] - reader.offsets[positions]
    for part in slice_by_weight(counts, _TOKENS_PER_BATCH):
        token_ids = np.concatenate(list(reader.documents(positions[part])), dtype="<u4")
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(positions[part]),
                "start": file_start + reader.offsets[positions[part]],
                "n_tokens": counts[part],
                "token_ids": to_binary_array(
                    token_ids, lengths_to_offsets(counts[part])
                ),
            }
        )
