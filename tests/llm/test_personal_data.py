"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

from formbook.llm.personal_data import masked, personal_data
from formbook.llm.queries import personal_data_spans
from tests.llm.corpora import EDGE_CASE_TEXTS, build_texts_df

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"
TEXT_FRAGMENTS = [
    *"@.-+_ ()\n😀é٣",
    *(
        "a",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "+1 (555) 010-0199",
        CARD,
        "42",
    ),
]


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def reference_spans(text: str) -> list[str]:
    def digits(match: str) -> str:
        return "".join(filter(str.isdigit, match))

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda s: 15 < len(digits(s)) < 20 and is_luhn_valid(digits(s)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def evaluate_column(spark, column_fn, texts: list) -> list:
    rows = (
        build_texts_df(spark, enumerate(texts))
        .select("doc_id", column_fn("text"))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def test_base_spans_match_reference_regexes(spark, rng, tmp_path):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    texts += [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f"]
    rows = [*enumerate(texts), (0, texts[0])]
    build_texts_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = personal_data_spans(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = reference_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row.spans.startswith(",".join(expected))
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        f"pay {IBAN} NOW": ["iban"],
        f"pay {IBAN.replace('82', '83')}": [],
        "my SSN is 219-09-9999": ["ssn"],
        "part 219-09-9999": [],
        "my SSN is 000-09-9999": [],
        "amex 3782 822463 10005": ["short_card"],
        "amex 3782 822463 10006": [],
        "call (555) 010-0199": ["local_phone"],
        "call about order 555 010 0199": [],
    }
    actual = evaluate_column(spark, personal_data, list(cases))
    assert (
        dict(zip(cases, ([span.kind for span in spans] for spans in actual))) == cases
    )


def test_iban_length_is_determined_by_country_code(spark):
    cases = {
        "ES91 2100 0418 4502 0005 1332 100 EUR": "[IBAN] 100 EUR",
        "BE68 5390 0754 7034 2024": "[IBAN] 2024",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "[IBAN]",
        "to:NO9386011117947, DE89370400440532013000.": "to:[IBAN], [IBAN].",
        "DE893704004405320130001 XNO9386011117947": "DE893704004405320130001 XNO9386011117947",
    }
    assert evaluate_column(spark, masked, list(cases)) == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    texts = ["server 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"]
    assert [span.score for (span,) in evaluate_column(spark, personal_data, texts)] == [
        0.9,
        0.6,
        0.3,
    ]


def test_masking_preserves_non_pii_text(spark):
    long_runs = "a" * 600_000 + "@ " + "0" * 600_000 + ".1.2 "
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        f"😀 ann@mail.example, {CARD}.": "😀 [EMAIL], [CARD].",
        "ann@10.0.0.1 too": "[EMAIL] too",
        f"{long_runs}+44 20 7946 0000": f"{long_runs}[PHONE]",
        "é 1 ann@mail.example": "é 1 [EMAIL]",
        "é 1 unchanged": "é 1 unchanged",
    }
    docs_df = build_texts_df(spark, enumerate(cases)).coalesce(1)
    assert [row[0] for row in docs_df.select(masked("text")).collect()] == list(
        cases.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_column(spark, personal_data, [])
        == evaluate_column(spark, masked, [])
        == []
    )
