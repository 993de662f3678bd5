"""Test PII spans against Python regular expressions. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col, size

from heatboard.llm import jobs
from heatboard.llm.__main__ import main
from heatboard.llm.personal_data import find_personal_data, redact
from tests.compare import explain_plan, collect_rows, read_stored_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_document,
    make_df,
    write_corpus,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = (
    *"  ..--@+_\n😀é0159x",
    *(
        "a@b.c",
        "10.0.0.255",
        "256.",
        "0000007.",
        "4111 1111 1111 1111",
        "4111111111111112",
    ),
    *("+1 (555) 010-9999", "+49 30", "00000000", " order ", " version "),
)


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return [span for *_, span in sorted(matches)]


def evaluate_column(spark, texts, column) -> list:
    docs_df = make_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    return [row["value"] for row in collect_rows(docs_df.select(column.alias("value")))]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=30)) for _ in range(1500)),
    ]
    docs = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    report_df = jobs.personal_data_report(
        spark, write_corpus(tmp_path, {"documents": docs})
    )
    assert not re.search("Python|Exchange", explain_plan(report_df))
    rows = index_by_id(collect_rows(report_df))
    for doc_id, text in enumerate(texts):
        spans, row = find_reference_spans(text), rows[doc_id]
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in PATTERNS
        ] == spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        for kind in PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)


def test_redaction_uses_validators_and_context(spark):
    redactions = {
        "😀 mail a.b@example.com, é 10.1.2.3!": "😀 mail [EMAIL], é [IP]!",
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "my SSN is 219-09-9999": "my SSN is [SSN]",
        "Tel. 030 5550 1234": "Tel. [LOCAL_PHONE]",
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "10.1.2.3 4111111111111111": "[IP] [CARD_NUMBER]",
        "to root@10.1.2.3.example.com end": "to [EMAIL][IP] end",
    }
    unchanged = [
        *EDGE_CASE_TEXTS,
        "pay GB83WEST12345698765432 now",
        "part 219-09-9999",
        "my SSN is 666-09-9999",
        "commit 0123456789abcdef0123456789abcdef",
        "invoice 4222222222222",
    ]
    redacted = redact(col("text"), find_personal_data(col("text")))
    assert evaluate_column(spark, [*redactions, *unchanged], redacted) == [
        *redactions.values(),
        *unchanged,
    ]


def test_context_words_adjust_score(spark):
    texts = [f"{word} 4111 1111 1111 1111" for word in ("order", "discard", "Card")]
    scores = find_personal_data(col("text"))["score"]
    assert evaluate_column(spark, texts, scores) == [[50], [70], [100]]


def test_handles_long_adversarial_texts(spark):
    n = 200_000
    texts = [
        "a" * n,
        "7" * n,
        "1-" * n,
        "+1" + "(" * n,
        "x@" + "y." * n + "z",
        "a@b.c " * 20_000,
    ]
    spans = find_personal_data(col("text"))
    assert evaluate_column(spark, texts, size(spans)) == [0, 0, 0, 0, 1, 20_000]
    assert evaluate_column(spark, texts[-1:], redact(col("text"), spans)) == [
        "[EMAIL] " * 20_000
    ]


def test_empty_table(spark, no_corpus_dir):
    assert collect_rows(jobs.personal_data_report(spark, no_corpus_dir)) == []


def test_cli_writes_report(spark, corpus, corpus_dir, tmp_path):
    main(["personal_data_report", "--data", corpus_dir, "--out", str(tmp_path)])
    stored_rows = read_stored_rows(spark, tmp_path / "personal_data_report" / "result")
    assert [row["spans"] for row in stored_rows] == [""] * len(corpus["documents"])
