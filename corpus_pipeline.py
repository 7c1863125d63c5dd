"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All but the last return only the columns
of ``documents``. Texts are never truncated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.llm.credentials import mask_secrets
from formbook.llm.jaccard import without_near_duplicates
from formbook.llm.language import (
    known_language_share,
    train_language_model,
    with_language,
)
from formbook.llm.mixing import plan_mix
from formbook.llm.packing import pack, tokenize_into_pieces
from formbook.llm.personal_data import masked
from formbook.llm.queries import SOURCE_WEIGHTS, read_corpus
from formbook.llm.running import with_stored_position
from formbook.llm.tokenizing import Vocabulary
from formbook.llm.workspace import stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Low enough to keep documents that are half listings or contain long quotes in another script.
MIN_LEARNED_FRACTION = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled documents and filter by known-language share.

    The share is summed over all learned languages, so multilingual documents are kept. Texts that
    are null or contain no letters are dropped. A null ``lang`` is filled with the prediction, and
    duplicate rows are treated identically. If the model learns no languages, all rows are kept.
    """
    docs = docs.select(*COLUMNS)
    model = train_language_model(docs)
    if not model.languages:
        return docs
    identified = with_language(docs, model).filter(
        known_language_share() >= MIN_LEARNED_FRACTION
    )
    return identified.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each group of near duplicates.

    A text with no near duplicate is kept, even if it has no words or its ID is null or duplicated.
    Rows with the same ID and text are reduced to one.
    """
    return without_near_duplicates(docs.select(*COLUMNS))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials with placeholders, and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null length.
    """
    masked_docs = mask_secrets(docs.select(*COLUMNS)).withColumn("text", masked("text"))
    return masked_docs.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, using each document zero to three times.

    Rows are returned in schedule order, so every contiguous range follows those weights. Null is
    treated as its own source, texts without words are dropped, and duplicate rows count as separate
    documents.
    """
    return plan_mix(docs.select(*COLUMNS), SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token chunks into sequences.

    ``position`` is the row's index in write order and distinguishes copies of the same document.
    ``sequence_id`` increases with it and defines the training order. A null or empty text produces
    only the end token ID.
    """
    indexed_docs = with_stored_position(docs.select("doc_id", "text"), "position")
    chunks = tokenize_into_pieces(indexed_docs, Vocabulary(spark), carry=["position"])
    packed = pack(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")), order=["position"]
    )
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
