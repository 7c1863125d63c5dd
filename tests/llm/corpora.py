"""Synthetic text generators and reference implementations shared by the operator tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "É é nbsp 　 😀 nul\x00 end",
    "12 34 -- !!",
    "x" * 70_000,
]

SYLLABLES = {
    "north": "sk vor ulf gry thr ond kja".split(),
    "south": "ma lo pé ti çu bela ni".split(),
    "east": "жа ко мир ты вё лу".split(),
}

# Names of the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "node key row item bin group size rank tile mask host salt template content identity origin "
    "count start end offset sequence_id score lang_pred component component_id n_links kept "
    "vector weight taken target assign hex matches _range _key lane prefix digest copy "
    "first part good documents anchor window file position _metadata"
).split()


def words(rng: random.Random, num_words: int, language: str = "north") -> list[str]:
    """Generate random words in one of the synthetic languages."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def prose(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words, language))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` to check that operators handle column name collisions."""
    return df.withColumns({name: F.lit("clash") for name in CLASHING_COLUMNS})


def build_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and the clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def shingle_list(text: str | None, width: int = 5) -> list[tuple]:
    """Return all word shingles in the text, including duplicates."""
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else ()
    return [tuple(tokens[start : start + width]) for start in starts]


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each node's connected component. Edges index into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
