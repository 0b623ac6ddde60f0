"""Secret scanning and redaction tests. All keys, passwords, users and hosts are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from brackish.llm import credentials, jobs
from brackish.llm.credentials import ALL_PATTERNS, SECRET, find_secrets, redact_secrets
from tests.helpers import assert_rows, final_plan, make_df, collect_rows
from tests.llm import helpers

ACCESS_ID = "AKIA" + "MADEUP00" * 2
HEX = "0a" * 8
OPAQUE_SECRET = "MadeUp/For0The1Test2" * 2
# Strong pattern definitions: a regex whose last group captures the value, and its minimum length.
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def plain_strong_spans(text):
    spans = [
        (kind, *match.span(match.lastindex))
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_strong_matches(text):
    matches = [
        (kind, *match.span())
        for kind, (pattern, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def reference_secrets(text, max_gap):
    """Return (kind, start, end, credential) for each finding by comparing all pairs of spans."""
    matches = [
        (m, n)
        for n, k in enumerate(ALL_PATTERNS)
        for m in re.finditer(k.pattern, text, re.A)
    ]
    spans, max_end = [], 0
    for start, rank, end in sorted((m.start(1), rank, m.end(1)) for m, rank in matches):
        if end - start >= ALL_PATTERNS[rank].min_length:
            spans += [(ALL_PATTERNS[rank], start, end)] * (
                ALL_PATTERNS[rank].strong or start >= max_end
            )
            max_end = max(max_end, end)
    section_ends = [
        m.start()
        for m in re.finditer(r"\n(?=[\t ]*(\[[^\[\]\n]+]|---)?[\t\r ]*\n)", text)
    ]

    def are_linked(left, right):
        (_, start, end), (_, next_start, _) = sorted(
            [left, right], key=lambda span: span[1]
        )
        return 0 <= next_start - end <= max_gap and not any(
            start < pos < next_start for pos in section_ends
        )

    credential_by_span = {}
    for secret in (span for span in spans if span[0].role == SECRET):
        linked_spans = [
            span
            for span in spans
            if span[0].role != SECRET and are_linked(secret, span)
        ]
        if any(kind.role in secret[0].confirmed_by for kind, _, _ in linked_spans):
            credential_by_span = (
                dict.fromkeys([secret, *linked_spans], secret[1]) | credential_by_span
            )
    return [
        (s[0].name, *s[1:], credential_by_span.get(s))
        for s in spans
        if s[0].strong or s in credential_by_span
    ]


def scan(spark, texts, **options):
    scanned_df = find_secrets(
        make_df(spark, "doc_id bigint, text string", enumerate(texts)), **options
    )
    fields = ("kind", "start", "end", "credential")
    rows = sorted(
        collect_rows(scanned_df.select("doc_id", "secrets")), key=lambda row: row[0]
    )
    return [
        [tuple(span[name] for name in fields) for span in spans] for _, spans in rows
    ]


def test_weak_matches_require_nearby_confirming_match(spark):
    cases = {
        f"🙂 {ACCESS_ID} {OPAQUE_SECRET} https://s3.example/b": [
            ("access", ACCESS_ID),
            ("opaque", OPAQUE_SECRET),
            ("url", "s3.example/b"),
        ],
        f"{OPAQUE_SECRET} https://s3.example/b": [],
        f"{ACCESS_ID}\n \r\n{OPAQUE_SECRET}": [("access", ACCESS_ID)],
        f"[one]\n{ACCESS_ID}\n[two]\n{OPAQUE_SECRET}": [("access", ACCESS_ID)],
        f"{OPAQUE_SECRET}{' ' * 200}{ACCESS_ID}": [
            ("opaque", OPAQUE_SECRET),
            ("access", ACCESS_ID),
        ],
        f"{OPAQUE_SECRET}{' ' * 201}{ACCESS_ID}": [("access", ACCESS_ID)],
        "Server=db.example:1433;Uid=kim;Pwd=n0t-re@l;": [
            ("host", "db.example:1433"),
            ("user", "kim"),
            ("password", "n0t-re@l"),
        ],
        "postgres://kim:madeup@db.example/shop?ssl=1": [
            ("url_user", "kim"),
            ("url_password", "madeup"),
            ("url", "db.example/shop"),
        ],
        "password: madeup": [],
        "user: kim\nhost: db.example": [],
        "user: kim\npassword: ${PASSWORD}": [],
        f"user: kim, see https://video.example/{OPAQUE_SECRET}": [],
        f"commit {HEX} at https://git.example": [("hex", HEX)],
        f"login=kim API_KEY='{HEX}'": [("user", "kim"), ("assign", HEX), ("hex", HEX)],
        # The first match is too short and consumes the key that would start the second match.
        "token=secret: made-up-and-long": [],
    }
    for (text, expected), spans in zip(cases.items(), scan(spark, cases)):
        assert [
            (kind, text[start:end]) for kind, start, end, _ in spans
        ] == expected, text


@pytest.mark.parametrize("reach", [7, 200])
def test_scan_matches_brute_force_on_random_text(spark, reach):
    rng = random.Random(reach)
    fragments = [
        ACCESS_ID,
        "AKIA",
        OPAQUE_SECRET,
        "0123abcd",
        "ToKen",
        "paſſword",
        "api_key",
        "pwd",
        "user",
    ]
    fragments += [
        "host",
        "db.example",
        "://",
        "@",
        "\n[part]\n",
        "---",
        *"==::  \n\n\"'é🙂;",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(400)]
    actual = scan(spark, texts, reach=reach)
    assert actual == [reference_secrets(text, reach) for text in texts]
    strong_spans = [
        [span[:3] for span in spans if span[0] in REFERENCE_PATTERNS]
        for spans in actual
    ]
    assert strong_spans == [*map(plain_strong_spans, texts)]
    assert {span[0] for spans in actual for span in spans} == {
        kind.name for kind in ALL_PATTERNS
    }


def test_long_login_list_yields_one_credential_per_line(spark):
    (spans,) = scan(spark, ["user=kim pwd=madeup\n" * 20_000], reach=5)
    assert len(spans) == 40_000 and len({span[3] for span in spans}) == 20_000


def test_redaction_masks_only_reported_spans(spark):
    def reference_redact(text, roles):
        segments = []
        max_end = 0
        role_by_kind = {kind.name: kind.role for kind in ALL_PATTERNS}
        for kind, start, end, _ in reference_secrets(text, 200):
            if role_by_kind[kind] in roles:
                segments += [text[max_end:start], f"[{role_by_kind[kind].upper()}]"] * (
                    start >= max_end
                )
                max_end = max(max_end, end)
        return "".join(segments) + text[max_end:]

    all_roles = {kind.role for kind in ALL_PATTERNS}
    url_text = "🙂 postgres://kim:madeup@db.example/shop?ssl=1"
    assert (
        reference_redact(url_text, all_roles)
        == "🙂 postgres://[IDENTIFIER]:[SECRET]@[ENDPOINT]?ssl=1"
    )
    rng = random.Random(13)
    fragments = [ACCESS_ID, HEX, OPAQUE_SECRET, "token=", "user:", *"  \né🙂;"]
    texts = [
        url_text,
        HEX,
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(300)),
    ]
    scanned_df = find_secrets(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )
    for roles in (all_roles, {SECRET}):
        redacted_df = redact_secrets(scanned_df, [*roles]).select("text", "redacted")
        assert_rows(
            redacted_df, [(text, reference_redact(text, roles)) for text in texts]
        )
    assert not re.search("Python|Arrow", final_plan(redacted_df))


def test_redaction_handles_edge_cases_and_long_login_list(spark):
    logins_df = make_df(
        spark, "doc_id bigint, text string", [(99, "é user=kim pwd=madeup\n" * 20_000)]
    )
    documents_df = helpers.make_edge_case_documents(spark).unionByName(
        helpers.with_conflicting_columns(logins_df)
    )
    scanned_df = find_secrets(documents_df.withColumnRenamed("a", "redacted"), reach=5)
    expected = [
        (doc_id, "[SECRET]" if text == "a" * 70_001 else text)
        for doc_id, text in helpers.EDGE_CASE_DOCUMENTS
    ]
    expected.append((99, "é user=[IDENTIFIER] pwd=[SECRET]\n" * 20_000))
    assert_rows(redact_secrets(scanned_df).select("doc_id", "redacted"), expected)
    assert collect_rows(redact_secrets(scanned_df.limit(0))) == []


def test_scan_handles_edge_cases_and_empty_input(spark):
    documents_df = helpers.make_edge_case_documents(spark).withColumnRenamed(
        "a", "secrets"
    )
    scanned_df = find_secrets(documents_df)
    assert scanned_df.columns == [*documents_df.drop("secrets").columns, "secrets"]
    expected = [
        (*row, "mine", len(plain_strong_spans(row[1])))
        for row in helpers.EDGE_CASE_DOCUMENTS
    ]
    assert_rows(
        scanned_df.selectExpr("doc_id", "text", "key", "size(secrets)"), expected
    )
    assert collect_rows(find_secrets(documents_df.limit(0))) == []


def test_job_matches_reference_without_python_udfs(spark, sample_data, monkeypatch):
    expected = []
    ranks = {kind.name: rank for rank, kind in enumerate(ALL_PATTERNS)}
    for doc_id, text in helpers.read_table_rows(
        sample_data, "documents", "doc_id", "text"
    ):
        strong_spans = reference_strong_matches(text)
        weak_spans = [
            span
            for span in reference_secrets(text, 200)
            if span[0] not in REFERENCE_PATTERNS
        ]
        all_spans = sorted(
            strong_spans + weak_spans, key=lambda span: (span[1], ranks[span[0]])
        )
        counts = [
            sum(span[0] == kind for span in strong_spans) for kind in REFERENCE_PATTERNS
        ]
        strong_csv, all_csv = (
            ",".join("{}:{}:{}".format(*s) for s in spans)
            for spans in (strong_spans, all_spans)
        )
        expected.append(
            (doc_id, *counts, sha256(strong_csv.encode()).hexdigest(), all_csv)
        )

    captured_dfs = []
    materialize = credentials.materialize
    monkeypatch.setattr(
        credentials,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    captured_dfs.append(jobs.secret_spans(spark, sample_data))
    assert_rows(captured_dfs[-1], expected)
    assert not any(
        re.search("Python|Arrow|Cartesian|NestedLoop", final_plan(df))
        for df in captured_dfs
    )


def test_job_includes_key_in_assignment_span(spark, tmp_path):
    cases = [
        (f'🙂 Token = "{HEX}"', (1, 0, 1), "assign:2:27,hex:11:27", ""),
        (
            f"user=kim secret:{ACCESS_ID}",
            (1, 1, 0),
            "assign:9:36,access:16:36",
            "user:5:8,",
        ),
        (f"{HEX}pikey=made-up-and-long", (1, 0, 1), "hex:0:16,assign:15:38", ""),
        ("password = too-short", (0, 0, 0), "", ""),
        (None, (0, 0, 0), "", ""),
    ]
    documents_df = make_df(
        spark, "doc_id bigint, text string", enumerate(case[0] for case in cases)
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            *counts,
            sha256(strong_csv.encode()).hexdigest(),
            weak_csv + strong_csv,
        )
        for doc_id, (_, counts, strong_csv, weak_csv) in enumerate(cases)
    ]
    assert_rows(jobs.secret_spans(spark, str(tmp_path)), expected)
