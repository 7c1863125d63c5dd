"""Mix data sources to target weights, interleaved so that the weights hold throughout the output.

Each source's documents are shuffled, upsampled if needed, and split into blocks with a fixed word
count. Output slots are numbered, and each slot's van der Corput point is mapped to a source through
the cumulative weights. A source's n-th block is assigned to its n-th slot. Because the sequence has
low discrepancy, any contiguous range of slots matches each source's share to within a few blocks.

Only built-in Spark expressions are used, and only single-row aggregates reach the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.llm.running import with_prefix_sums
from formbook.llm.workspace import stored, materialize_with_ids

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Maximum number of bins used to turn the point-to-source range join into an equi-join.
_CELLS = 2**16


def _source_key() -> Column:
    """Return a non-null source key that sorts by code point, with the null source last."""
    source = F.col("source").cast("string")
    return F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(_source_key(), "text").alias("content"))


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan; see :func:`plan_mix`."""

    _docs: DataFrame
    _sized: DataFrame
    _sources: DataFrame
    _segments: DataFrame

    def schedule(self) -> DataFrame:
        """Return document segments, to be read by ascending ``slot`` and in-block ``offset``.

        Each row selects ``words`` words of ``doc_id``, starting at ``first_word``, for the given
        ``epoch``. Both ``first_word`` and ``epoch`` are zero-based. Slot numbers have gaps.
        """
        columns = ("slot", "offset", "source", "doc_id", "epoch", "first_word", "words")
        return self._segments.select(*columns)

    def usage(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target`` and words ``taken`` for each input row.

        Also includes the row's ``source`` and the sorted ``slots`` of the blocks with its words.
        """
        usage_df = self._segments.groupBy("row").agg(
            F.sum("words").alias("taken"),
            F.sort_array(F.collect_set("slot")).alias("slots"),
        )
        joined_df = self._sized.join(usage_df, "row", "left").join(
            self._sources, "origin"
        )
        metrics = (
            "size",
            "source_size",
            "target",
            zero_if_null("taken").alias("taken"),
        )
        slots = F.coalesce("slots", F.array()).alias("slots")
        return joined_df.select("doc_id", *metrics, "source", slots)

    def documents(self) -> DataFrame:
        """Return the input rows in schedule order, once for each time they are sampled.

        Text is never truncated: a document cut off by its source's quota is included if at least
        half of it is scheduled. Rows with the same ID, source and text are interchangeable.
        """
        # A source's blocks get ascending slots, so a sample's first word determines its position.
        samples_df = self._segments.filter(
            "first_word = 0 AND 2 * words_of_use >= size"
        )
        samples_df = samples_df.select(
            "identity", F.struct("slot", "offset").alias("place")
        )
        # Match the join key types, including nullability, so the join reuses the text shuffle.
        join_key = _document_key().cast(samples_df.schema["identity"].dataType)
        keyed_df = self._docs.select(
            join_key.alias("identity"), F.struct("*").alias("content")
        )
        joined_df = samples_df.join(keyed_df.dropDuplicates(["identity"]), "identity")
        return joined_df.orderBy("place").select("content.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, from ``doc_id``, ``source`` and ``text``.

    ``weights`` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in code point order, nulls last. Each source's
    target is capped at ``max_epochs`` times its size, and the excess is redistributed to the other
    sources by weight. Each source contributes its target rounded to a whole number of words.

    Null is treated as a separate source. Null or blank text has size 0 and is never sampled; long
    text spans multiple blocks. Every row counts as a document, even with a null or duplicate ID.
    Other columns are ignored, and empty input produces empty output. The plan is deterministic for
    a given ``seed`` and input, regardless of row order or partitioning.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "a mix needs weights and a share of 0 or more, an epoch and a block size"
        )
    size = (
        zero_if_null(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    keys = (_source_key().alias("origin"), _document_key().alias("identity"))
    doc_sizes_df = materialize_with_ids(
        docs.select("doc_id", "source", size, *keys), "row"
    )

    sources_df = doc_sizes_df.groupBy("origin", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = _with_targets(
        stored(_with_weights(sources_df, weights)), share, max_epochs
    )
    sources_df = sources_df.withColumn("quota", F.round("target").cast("long"))
    sources_df = sources_df.withColumn(
        "blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    prefix_sum_cols = {
        "first_block": F.col("blocks"),
        "source_start": F.col("source_size"),
    }
    sources_df = stored(with_prefix_sums(sources_df, ["origin"], **prefix_sum_cols))

    segments_df = _split_into_blocks(
        doc_sizes_df, sources_df, max_epochs, block_words, seed
    ).join(_assign_block_slots(sources_df), "block")
    return MixPlan(docs, doc_sizes_df, sources_df, segments_df)


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        weights_df = weights_df.select(_source_key().alias("origin"), "weight")
        sources_df, weight = sources_df.join(
            weights_df, "origin", "left"
        ), zero_if_null("weight")
    else:
        sources_df = with_prefix_sums(sources_df, ["origin"], turn=F.lit(1))
        weight_idx = (F.col("turn") % len(weights)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in weights]), weight_idx)
    return sources_df.select("origin", "source_size", weight.alias("weight"))


def _with_targets(sources_df: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count per source, proportional to weight and capped by ``max_epochs``.

    Each iteration redistributes the shortfall of capped sources to the rest, which may cap more of
    them. This is Newton's method on a piecewise linear total, so it converges in a few iterations.
    """
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = cap <= scale * F.col("weight")
        total_words, capped_words, uncapped_weight = sources_df.agg(
            zero_if_null(F.sum("source_size")),
            zero_if_null(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (total_words * share - capped_words) / uncapped_weight)
            <= scale
        ):
            break
        scale = next_scale
    return sources_df.withColumn(
        "target", F.least(cap.cast("double"), scale * F.col("weight"))
    )


def _assign_block_slots(sources_df: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block``. Blocks are numbered globally, in source order."""
    num_blocks = sources_df.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, (num_blocks - 1).bit_length())
    bin_size = num_blocks // _CELLS + 1
    # Scaled by 2**bits, a van der Corput point is its slot number with the bits reversed. Bit
    # reversal is a permutation, so each source gets exactly as many slots as it has blocks.
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    points_df = (
        sources_df.sparkSession.range(2**bits).toDF("slot").withColumn("point", point)
    )
    points_df = points_df.withColumn("cell", F.expr(f"point DIV {bin_size}"))

    ranges_df = sources_df.filter("blocks > 0").selectExpr(
        "first_block", "first_block + blocks - 1 last"
    )
    bins = F.expr(f"sequence(first_block DIV {bin_size}, last DIV {bin_size})")
    slots_df = points_df.join(ranges_df.withColumn("cell", F.explode(bins)), "cell")
    slots_df = slots_df.filter("point BETWEEN first_block AND last").select(
        "first_block", "slot"
    )
    return with_prefix_sums(slots_df, slots_df.columns, block=F.lit(1)).drop(
        "first_block"
    )


def _split_into_blocks(
    doc_sizes_df: DataFrame,
    sources_df: DataFrame,
    max_epochs: int,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Return the document segments that make up each ``block``."""
    sort_keys = ["origin", F.xxhash64("identity", F.lit(seed)), "identity", "row"]
    positions_df = with_prefix_sums(
        doc_sizes_df.filter("size > 0"), sort_keys, position=F.col("size")
    )
    samples_df = positions_df.join(sources_df, "origin")
    samples_df = samples_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    samples_df = samples_df.withColumn(
        "begin", F.expr("epoch * source_size + position - source_start")
    )
    samples_df = samples_df.filter("begin < quota").withColumn(
        "stop", F.expr("least(begin + size, quota)")
    )

    spanned_blocks = F.expr(
        f"sequence(begin DIV {block_words}, (stop - 1) DIV {block_words})"
    )
    block_start = F.col("own_block") * block_words
    segment_start = F.greatest("begin", block_start)
    return samples_df.withColumn("own_block", F.explode(spanned_blocks)).select(
        *("row", "doc_id", "source", "identity", "size", "epoch"),
        (F.col("stop") - F.col("begin")).alias("words_of_use"),
        (F.col("first_block") + F.col("own_block")).alias("block"),
        (segment_start - block_start).alias("offset"),
        (segment_start - F.col("begin")).alias("first_word"),
        (F.least("stop", block_start + block_words) - segment_start).alias("words"),
    )
