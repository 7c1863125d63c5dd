"""Main-text extraction by inferring each host's page template.

Tokens that a template renders together occur equally often on each of the host's pages, so grouping
frequent tokens by that occurrence vector gives equivalence classes (Arasu and Garcia-Molina, 2003).
Classes that are consistently ordered and nested form the template. The remaining text fills its
slots, and each of the host's layouts has one slot that marks its article.

Spark computes the classes by aggregating over all of a host's pages, so no task loads a whole host.
Each page is parsed once, into an outline that is used for both inference and extraction.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Batches, map_batches, map_texts, slice_by_bytes
from formbook.llm.layouts import Template
from formbook.llm.markup import Page
from formbook.llm.outlines import outline
from formbook.llm.slots import main_text, score_slots
from formbook.llm.workspace import stored, workspace
from formbook.operators.groups import build_lookup_table

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_MIN_SHARE = 0.02
_LOCATION_COLUMNS = ("token", "slot", "parent")
_TOTAL_COLUMNS = ("count", "first", "prose", "pull")


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page and return its ``page_id``, ``url``, ``host`` and ``outline``."""

    def parse_html(htmls: pa.Array) -> pa.Array:
        return pa.array(map(outline, htmls.to_pylist()), pa.string())

    url = F.col("url").cast("string")
    outline_col = map_texts("html", parse_html, "string")
    host = F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit("")).alias(
        "host"
    )
    return pages.select(
        F.col("page_id").cast("long"), url, host, outline_col.alias("outline")
    )


def _page_tokens(page: Page) -> list[tuple]:
    """Return each token with its location (slot for text, parent for a tag) and page totals."""
    prose = Counter()
    for block in page.blocks:
        prose[block.token] += block.prose
        prose[block.element.role] += block.prose
    slots = {block.token: block.element.role for block in page.blocks}
    parents = {element.role: element.parent.role for element in page.elements[1:]}
    first_pos = dict(zip(reversed(page.tokens), range(len(page.tokens), 0, -1)))
    counts = Counter(page.tokens) if page.blocks else {}
    scores = score_slots(page)
    return [
        (
            key,
            slots.get(key),
            parents.get(key),
            n,
            first_pos[key],
            prose[key],
            scores.get(key, 0),
        )
        for key, n in counts.items()
    ]


def infer_templates(pages: DataFrame, min_support: float = _MIN_SHARE) -> DataFrame:
    """Infer a ``template`` for each ``host``, as a JSON list of its equivalence classes.

    A token is frequent if it appears on more than one page, and on at least a ``min_support``
    fraction of the host's pages. A template is therefore at most ``1 / min_support`` times the
    host's mean page size, regardless of the number of pages.
    """
    with workspace(pages.sparkSession) as materialize:
        return stored(
            _infer_from_outlines(materialize(_parse_outlines(pages)), min_support)
        )


def _infer_from_outlines(outlines: DataFrame, min_support: float) -> DataFrame:
    pages = outlines.filter("host IS NOT NULL")
    fields = (*_LOCATION_COLUMNS, *_TOTAL_COLUMNS)
    arrow_type = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))
    tokens = map_texts(
        "outline",
        lambda batch: pa.array(
            [_page_tokens(Page(x)) for x in batch.to_pylist()], arrow_type
        ),
        f"array<struct<{', '.join(f'{name} long' for name in fields)}>>",
    )
    page_hash = F.xxhash64("page_id", "outline").alias("page")
    tokenized = pages.select("host", page_hash, tokens.alias("all"))
    # A sum of hashes gives an order-independent fingerprint of the occurrence vector.
    occurrence_hash = F.xxhash64("page", "count").cast("decimal(28)")
    vectors = tokenized.select("host", "page", F.inline("all")).groupBy(
        "host", *_LOCATION_COLUMNS
    )
    vectors = vectors.agg(
        F.count("*").alias("pages"),
        F.sum(occurrence_hash).alias("vector"),
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS),
    )
    host_counts = build_lookup_table(pages, ["host"], host_pages=F.count("*"))
    frequent = vectors.filter("pages > 1").join(host_counts, "host")
    frequent = frequent.filter(F.col("pages") >= min_support * F.col("host_pages"))

    members = F.array_sort(
        F.collect_list(F.struct("first", *_LOCATION_COLUMNS, "prose", "pull"))
    )
    classes = frequent.groupBy("host", "vector", "pages", "count").agg(
        members.alias("members")
    )
    template = F.to_json(
        F.array_sort(F.collect_list(F.struct("pages", "count", "members")))
    )
    return classes.groupBy("host").agg(template.alias("template"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None, broadcast_bytes: int = 2**23
) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace inside a block collapses to one space, and blocks
    are joined by newlines. If ``templates`` is omitted, they are inferred from ``pages``. A page
    whose host has no template, or whose URL is null or has no host, falls back to its own markup,
    as do parts of a layout too rare to be in the template.

    A null page or one with no article yields an empty string. Pages are never truncated, and take
    time and memory linear in their size. Duplicate rows are preserved. Ties between slots go to the
    earlier one. Other columns are ignored, and empty input produces empty output.

    Templates are broadcast if their total size is at most ``broadcast_bytes``, otherwise shuffled.
    """
    outlines = _parse_outlines(pages)
    if templates is None:
        outlines = stored(outlines)
        templates = _infer_from_outlines(outlines, _MIN_SHARE)
    templates = stored(templates.select("host", "template"))
    joined = _with_template(outlines, templates, broadcast_bytes)
    return map_batches(
        joined, _extract_text_batches, "page_id long, url string, text string"
    )


def _with_template(
    pages: DataFrame, templates: DataFrame, broadcast_bytes: int
) -> DataFrame:
    # Templates compress so well that Spark's file-based size estimate would be too low.
    (total_bytes,) = templates.agg(
        F.sum(F.octet_length(F.concat("host", "template")))
    ).first()
    if (total_bytes or 0) <= broadcast_bytes:
        return pages.join(F.broadcast(templates), "host", "left")

    # Salt the join key to spread each host over all partitions, replicating its template per salt.
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pages = pages.withColumn(
        "salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(8 * partitions))
    )
    salted_templates = (
        pages.select("host", "salt").distinct().join(templates.hint("merge"), "host")
    )
    return pages.join(salted_templates.hint("merge"), ["host", "salt"], "left").drop(
        "salt"
    )


def _extract_text_batches(batches: Batches) -> Batches:
    for pages in (
        batch[part] for batch in batches for part in slice_by_bytes(batch["outline"])
    ):
        templates = map(Template.parse, pages["template"].to_pylist())
        texts = map(main_text, map(Page, pages["outline"].to_pylist()), templates)
        yield pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
