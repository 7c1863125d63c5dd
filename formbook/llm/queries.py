"""Named queries that run the corpus operators on a data directory and return compact results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm import credentials, personal_data
from formbook.llm.embeddings import find_near_duplicate_vectors
from formbook.llm.exact_copies import find_exact_duplicates
from formbook.llm.filter_audit import (
    basic_filters,
    count_by_filter_mask,
    build_filter_order_report,
)
from formbook.llm.hard_negatives import mine_hard_negatives
from formbook.llm.jaccard import find_jaccard_components
from formbook.llm.language import train_language_model, with_language
from formbook.llm.mixing import plan_mix
from formbook.llm.packing import pack, tokenize_into_pieces
from formbook.llm.simhash import simhash, with_fingerprint_clusters
from formbook.llm.templates import extract_main_text
from formbook.llm.token_files import read_token_files, write_token_files
from formbook.llm.tokenizing import Vocabulary
from formbook.llm.workspace import stored
from formbook.sources.parquet import table_path
from formbook.storage.scratch import create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
ANCHOR_INTERVAL = 50


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its cluster at a Hamming radius of 3."""
    fingerprints = read_corpus(spark, data_dir).select(
        "doc_id", simhash("text").alias("fingerprint")
    )
    return with_fingerprint_clusters(stored(fingerprints))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence, offset and checksum of each document piece."""
    pieces = tokenize_into_pieces(read_corpus(spark, data_dir), Vocabulary(spark))
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_corpus(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    predictions = with_language(docs, train_language_model(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate cluster at a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.8."""
    return find_jaccard_components(read_corpus(spark, data_dir))


def _span_report_columns(spans: str, base_kinds: Sequence[str]) -> list[Column]:
    """Build counts and a digest of the base-kind spans, plus all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans)).alias("spans"),
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets, with counts of likely live ones and widely copied examples.

    Each document is treated as a repository, and its source as the repository's owner.
    """

    def count_verdict(verdict: str) -> Column:
        matching_secrets = F.filter(
            "secrets", lambda secret: secret["verdict"] == verdict
        )
        return F.size(matching_secrets).cast("long").alias(f"n_{verdict}")

    report_columns = _span_report_columns("secrets", credentials.BASE_KINDS)
    scanned = credentials.scan_secrets(read_corpus(spark, data_dir))
    return scanned.select(
        "doc_id", *report_columns, count_verdict("live"), count_verdict("example")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and their ``top_score``, which is 0 if there are none."""
    docs = read_corpus(spark, data_dir)
    scanned = docs.select("doc_id", personal_data.personal_data("text").alias("found"))
    top_score = F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("top_score")
    return scanned.select(
        "doc_id", *_span_report_columns("found", personal_data.BASE_KINDS), top_score
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in the data mix and the slots where it is used.

    Source weights cycle through 1, 2 and 3.
    """
    usage = plan_mix(read_corpus(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage.withColumn(
        "slots", F.array_join(F.col("slots").cast("array<string>"), ",")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back and return each document's location and checksum."""
    tokens_dir = f"{output_dir or create_scratch_folder(spark)}/tokens"
    write_token_files(read_corpus(spark, data_dir), tokens_dir, Vocabulary(spark))
    documents = read_token_files(spark, tokens_dir)
    return documents.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five basic filters removes per source, for all 120 orderings."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    filters = basic_filters()
    return build_filter_order_report(
        count_by_filter_mask(docs, filters, labels), filters
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and exact-duplicate group, which keeps its largest ID."""
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read_corpus(spark, data_dir).withColumn("text_sha256", checksum)
    return find_exact_duplicates(docs, keep="largest", carry=["text_sha256"]).drop(
        "settled_by"
    )


def negative_triples(
    spark: SparkSession, data_dir: str, every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Return (anchor, positive, hard negative) triples for anchor IDs divisible by ``every``."""
    return mine_hard_negatives(
        read_corpus(spark, data_dir, "embeddings"), F.col("vec_id") % every == 0
    )
