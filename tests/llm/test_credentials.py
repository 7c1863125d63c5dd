"""Tests for secret scanning and masking. All keys and passwords are synthetic."""

import re
import string
from collections import defaultdict
from hashlib import sha256

from formbook.llm.credentials import scan_secrets, mask_secrets
from formbook.llm.queries import secret_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

TEXT_FRAGMENTS = [
    *"=: \"'\n😀é-ſK",
    *("token", "token=", "API_KEY: ", "apikey", "PassWd", "secret"),
    *("AKIA", "Q7ZP2M4X", "0a1b2c3d4e5f"),
]


def table(spark, rows: list[tuple]):
    schema = "doc_id long, source string, text string"
    return with_clashing_columns(spark.createDataFrame(rows, schema))


def random_key(rng, length: int = 24) -> str:
    return "".join(rng.choices(string.ascii_letters + string.digits, k=length))


def reference_spans(text: str) -> list[str]:
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, rng, tmp_path):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefg",
        "😀 token=hunter22 " * 5000,
        "f" * 100_000,
    ]
    rows = [*((n, None, text) for n, text in enumerate(texts)), (0, None, texts[0])]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = secret_spans(spark, str(tmp_path)).collect()
    assert len(results) == len(rows)
    for row in results:
        expected = reference_spans(texts[row.doc_id] or "")
        assert row.spans == ",".join(expected)
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
    assert all(
        sum(row[f"n_{kind}"] for row in results) for kind in ("assign", "access", "hex")
    )


def test_owner_count_distinguishes_examples_from_live_secrets(spark, rng):
    tutorial_text = f"api_key = {random_key(rng)} or ghp_{random_key(rng)}"
    private_text = f"secret: '{random_key(rng)}' and ghp_{random_key(rng)}"
    forked_text = f"https://ann:{random_key(rng)}@host.example Bearer {random_key(rng)}"
    rows = [(n, f"owner{n % 4}", tutorial_text) for n in range(300)]
    rows += [(n, "owner0", private_text) for n in range(300, 320)]
    rows += [(400, None, forked_text)] * 9 + [(None, "owner1", forked_text)]
    rows += [(500, "owner2", "password=changeme ghp_xxxxxxxxxxxxxxxxxxxxxxxx")]
    results = scan_secrets(table(spark, rows)).collect()
    findings = {
        doc_id: [
            (secret.kind, secret.verdict, secret.repositories, secret.owners)
            for secret in secrets
        ]
        for doc_id, secrets in results
    }
    assert len(results) == len(rows)
    assert findings[0] == [("assign", "example", 300, 4)]
    assert findings[300] == [("assign", "live", 20, 1), ("service", "live", 20, 1)]
    assert (
        findings[400]
        == findings[None]
        == [("url", "live", 2, 2), ("bearer", "live", 2, 2)]
    )
    assert findings[500] == [("assign", "weak", 1, 1)]


def test_scan_handles_empty_input(spark):
    assert scan_secrets(table(spark, [])).collect() == []


def test_repository_and_owner_counts_match_reference(spark, rng):
    keys = [random_key(rng) for _ in range(25)]
    rows = []
    repos_by_hash = defaultdict(set)
    for _ in range(150):
        repository, owner = rng.randrange(40), rng.choice(["a", "b", "c", "d", None])
        sampled_keys = rng.choices(keys, range(25, 0, -1), k=rng.randrange(3))
        rows.append(
            (repository, owner, " ".join(f"token={key}" for key in sampled_keys))
        )
        for key in sampled_keys:
            repos_by_hash[sha256(key.encode()).hexdigest()].add((owner, repository))
    secrets = [
        secret
        for row in scan_secrets(table(spark, rows)).collect()
        for secret in row.secrets
    ]
    assert {
        secret.sha256: (secret.repositories, secret.owners) for secret in secrets
    } == {
        key_hash: (len(repos), len({owner for owner, _ in repos}))
        for key_hash, repos in repos_by_hash.items()
    }


def test_masks_all_live_secrets_and_preserves_other_text(spark, rng):
    key = random_key(rng)
    hex_key = "".join(rng.sample("0123456789abcdef" * 2, 32))
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f"😀 api_key: '{key}', password=changeme": "😀 api_key: '[SECRET]', password=changeme",
        f"{hex_key} AKIA{key.upper()} {'a' * 40}": f"[SECRET] [SECRET] {'a' * 40}",
        f"ftp://ann:{key}@host Bearer {key}": "ftp://ann:[SECRET]@host Bearer [SECRET]",
        f"{'word ' * 100_000}ghp_Z{hex_key}Z.": f"{'word ' * 100_000}[SECRET].",
    }
    docs = table(spark, [(n, "one", text) for n, text in enumerate(cases)])
    masked_df = mask_secrets(docs)
    assert masked_df.columns == docs.columns
    assert [row.text for row in masked_df.collect()] == list(cases.values())
    results = scan_secrets(masked_df).collect()
    assert "live" not in {secret.verdict for row in results for secret in row.secrets}
