"""Shared fixtures for the corpus operator tests."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from formbook.llm.tokenizing import DEFAULT_VOCABULARY, END_ID, Vocabulary


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_dir):
    """Return a reference encoder that calls the tokenizer directly and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_VOCABULARY))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def scattered(configure) -> None:
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones would."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 5)


@pytest.fixture
def text_shuffles(configure):
    """Return a function that counts shuffles of the text column, with auto-broadcast disabled."""

    def count_text_exchanges(plan) -> int:
        shuffles_text = (
            plan.nodeName() == "Exchange"
            and "text:string" in plan.schema().catalogString()
        )
        children = plan.children()
        return shuffles_text + sum(
            count_text_exchanges(children.apply(i)) for i in range(children.size())
        )

    def count_text_shuffles(df) -> int:
        configure("spark.sql.adaptive.enabled", "false")
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        return count_text_exchanges(df._jdf.queryExecution().executedPlan())

    return count_text_shuffles
