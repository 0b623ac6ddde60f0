"""Detect secrets in text by linking the parts of a credential, using only DataFrame operations.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates have
a distinctive format and are always reported. Weak candidates, such as a user name, a short password
or a random-looking string, are common in harmless text. They are reported only when a complementary
part appears nearby in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    expr,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zeroifnull,
)

from brackish.llm.rows import with_surrogate_key, with_struct_fields
from brackish.llm.texts import sanitize_text
from brackish.sources.files import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex rule that detects one kind of credential part.

    Group 1 of `pattern` captures the part and must end where the match ends. Non-overlapping
    matches are found left to right, then parts shorter than `min_length` are dropped. A secret is
    confirmed by a part whose role is in `confirmed_by`. If `hints` are given, every match must
    contain one of these substrings, so texts without any of them can skip the regex.
    """

    name: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    confirmed_by: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_OPERATORS = (":", "=")
# A value that is not a placeholder such as $PASSWORD, <user>, {{ name }} or ****.
_VALUE = r"""(?![$<{%*])([^\s"',;&]++)"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*+(?::\d++)?+"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"

STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]++)",
        strong=True,
        min_length=12,
        confirmed_by=(IDENTIFIER, ENDPOINT),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "access", IDENTIFIER, "(AKIA[A-Z0-9]{14,}+)", strong=True, hints=("AKIA",)
    ),
    CredentialPattern(
        "hex", SECRET, "([0-9a-f]{16,}+)", strong=True, confirmed_by=(IDENTIFIER,)
    ),
)
# An unlabelled secret requires an identifier, because hashes and ids often appear near endpoints.
WEAK_PATTERNS = (
    CredentialPattern(
        "password",
        SECRET,
        rf"(?i:pass(?:word|wd|phrase)|(?<![a-z])pass|pwd|secret|token|(?:api|account)_?key)"
        rf"{_ASSIGNMENT}{_VALUE}",
        min_length=4,
        confirmed_by=(IDENTIFIER, ENDPOINT),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        rf"(?i:user(?:_?name)?|login|(?<![a-z])uid|(?:client|app|key)_?id|account_?(?:name|s?id))"
        rf"{_ASSIGNMENT}{_VALUE}",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, r"://([^\s:/@]++)(?=:[^\s/@]++@)", hints=("://",)
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        r"://[^\s:/@]*+:(?![$<{*])([^\s/@]++)(?=@)",
        confirmed_by=(IDENTIFIER, ENDPOINT),
        hints=("://",),
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        rf"""://(?:[^\s/@]*+@)?+({_HOST}(?:/[^\s"'<>?;]*+)?+)""",
        hints=("://",),
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}({_HOST})(?!://)",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*?\d)(?={_TOKEN_CHAR}*?[A-Z])"
        rf"(?={_TOKEN_CHAR}*?[a-z])({_TOKEN_CHAR}++={{0,2}}+)",
        confirmed_by=(IDENTIFIER,),
    ),
)
ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS)

# A scope ends at a blank line, a [section] heading or a line of three dashes.
_SCOPE_END = CredentialPattern(
    "scope_end",
    "boundary",
    r"(\n)(?=[\t\x20]*+(?:\[[^\[\]\n]++\]|---)?+[\t\r\x20]*+\n)",
)
_SPAN_FIELDS = ["start", "rank", "end", "kind", "role"]
_SECRETS_SCHEMA = (
    "array<struct<kind: string, role: string, start: long, end: long, credential: long,"
    " match_start: long>>"
)


def find_secrets(
    documents: DataFrame,
    kinds: Sequence[CredentialPattern] = ALL_PATTERNS,
    reach: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan each full text and add a `secrets` column, replacing any existing one.

    Each entry has a `kind`, a `role`, and `start` and `end` (exclusive) offsets in code points.
    Entries are sorted by start, then by the order of `kinds`. Two parts are linked if they share a
    scope and are at most `reach` characters apart. A confirmed secret and its linked identifiers
    and endpoints form one `credential`, identified by the secret's start offset; a part shared by
    several is assigned to the first. Strong parts are always reported. Weak parts are dropped if
    they have no credential or start inside an earlier part. The full match, including any label
    such as `token = "`, runs from `match_start` to `end`.

    Null or empty text yields an empty array. All rows are preserved, even with duplicate or null
    ids, and empty input gives empty output. Texts are scanned once, map-side, and only spans are
    shuffled.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    keyed = with_surrogate_key(documents, id_column)
    texts = keyed.select("key", col("row")[text_column].alias("text"))
    parts = materialize(
        _extract_candidate_parts(texts.withColumn("text", sanitize_text("text")), kinds)
    )

    candidates = parts.join(
        _link_credential_parts(parts, kinds, reach), ["key", "start", "rank"], "left"
    )
    sorted_spans = sort_array(
        collect_list(struct(*_SPAN_FIELDS, "credential", "match_start"))
    )
    fields = ("kind", "role", "start", "end", "credential", "match_start")
    output_spans = transform(
        sorted_spans, lambda span: struct(*(span[name] for name in fields))
    )
    secrets_by_key = (
        candidates.where("strong OR credential IS NOT NULL")
        .groupBy("key")
        .agg(output_spans.cast(_SECRETS_SCHEMA).alias("secrets"))
    )
    secrets = coalesce("secrets", array().cast(_SECRETS_SCHEMA)).alias("secrets")
    return with_struct_fields(
        keyed.join(secrets_by_key, "key", "left"), struct(secrets), "row.*"
    )


def redact_secrets(
    scanned: DataFrame,
    roles: Sequence[str] = (IDENTIFIER, SECRET, ENDPOINT),
    text_column: str = "text",
) -> DataFrame:
    """Add a `redacted` text column to the output of `find_secrets`, masking parts in `roles`.

    Each part is replaced by its upper-case role, such as `[SECRET]`, which also hides its length.
    Overlapping parts share the mask of the first one. All other characters are preserved.

    Null text stays null, and text with nothing to mask is unchanged. Runtime is linear in the text
    length, regardless of the number of parts. All rows are preserved, including duplicates, an
    existing `redacted` column is replaced, and empty input gives empty output. Requires no shuffle.
    """
    spans = F.filter("secrets", lambda span: span.role.isin(*roles))
    mask_args = struct(
        split(sanitize_text(text_column), "").alias("characters"),
        spans.alias("spans"),
        array_prepend(sort_array(spans["end"]), lit(0).cast("long")).alias("ends"),
    )
    # Wrap the struct in an array so its three fields are evaluated once rather than on every use.
    masked = transform(
        array(mask_args),
        lambda args: _mask_spans(args.characters, args.spans, args.ends),
    )
    redacted = when(size(spans) > 0, masked[0]).otherwise(col(text_column))
    return with_struct_fields(scanned, struct(redacted.alias("redacted")))


def _mask_spans(characters: Column, spans: Column, ends: Column) -> Column:
    """Build the masked text from `spans` sorted by start and their sorted `ends`, prefixed with 0.

    The span at index n overlaps no earlier span if and only if n spans have ended by its start.
    """

    def slice_text(start: Column, end: Column) -> Column:
        # Index into the array, because substring would rescan the text from the start every time.
        sliced = transform(
            sequence(start, end - 1), lambda i: characters[i.cast("int")]
        )
        return when(start < end, concat_ws("", sliced)).otherwise("")

    def build_masked_segment(span: Column, index: Column) -> Column:
        mask = concat(lit("["), upper(span.role), lit("]"))
        return when(
            ends[index] <= span.start, concat(slice_text(ends[index], span.start), mask)
        )

    suffix = slice_text(element_at(ends, -1), size(characters))
    return concat_ws("", transform(spans, build_masked_segment), suffix)


def _extract_candidate_parts(
    texts: DataFrame, kinds: Sequence[CredentialPattern]
) -> DataFrame:
    """Return one row per candidate part in each `key`'s text, with its `scope` number."""

    def should_search(kind: CredentialPattern) -> Column:
        # Skip a pattern that needs confirmation if the text cannot contain a confirming part.
        confirming_kinds = [other for other in kinds if other.role in kind.confirmed_by]
        return _contains_hints([kind]) & (
            kind.strong or not confirming_kinds or _contains_hints(confirming_kinds)
        )

    match_arrays = [_find_matches(kind, should_search(kind)) for kind in kinds]
    match_arrays.append(
        _find_matches(
            _SCOPE_END, _contains_hints([k for k in kinds if k.role != SECRET])
        )
    )
    matches = texts.select(
        "key", posexplode_outer(array(*match_arrays)).alias("rank", "matches")
    )
    matches = matches.select(
        "key", "rank", posexplode("matches").alias("number", "match")
    )

    def get_kind_field(field: str) -> Column:
        return lit([getattr(kind, field) for kind in (*kinds, _SCOPE_END)])[col("rank")]

    # Both windows are bounded by the length of a single text, and they share one shuffle.
    match_window = Window.partitionBy("key", "rank").orderBy("number")
    preceding_window = Window.partitionBy("key").orderBy("start", "rank")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        matches.repartition("key")
        .withColumn("end", F.sum("match.advance").over(match_window))
        .where(col("match.length") >= get_kind_field("min_length"))
        .withColumns({"kind": get_kind_field("name"), "role": get_kind_field("role")})
        .withColumns(
            {"start": expr("end - match.length"), "strong": get_kind_field("strong")}
        )
        .withColumn("scope", count_if(col("rank") == len(kinds)).over(preceding_window))
        .withColumn("taken", zeroifnull(F.max("end").over(preceding_window)))
        .where(f"rank < {len(kinds)} AND (strong OR start >= taken)")
        .select(
            "key",
            "scope",
            *_SPAN_FIELDS,
            "strong",
            expr("end - match.whole AS match_start"),
        )
    )


def _contains_hints(kinds: Sequence[CredentialPattern]) -> Column:
    """Return a prefilter that is false when missing hints rule out every pattern in `kinds`."""
    hints = sorted({hint for kind in kinds for hint in kind.hints or [""]})
    return reduce(or_, map(col("text").contains, hints), lit(False))


def _find_matches(kind: CredentialPattern, prefilter: Column) -> Column:
    """Return each match's `whole` length, part `length` and `advance` from the previous match.

    Spark does not expose match offsets, but they can be recovered by summing match and gap lengths.
    """
    pattern = lit(kind.pattern)
    full_matches, parts = (
        regexp_extract_all("text", pattern, group) for group in (0, 1)
    )
    gaps = split("text", pattern)
    segments = arrays_zip(
        gaps.alias("gap"), full_matches.alias("whole"), parts.alias("part")
    )

    def compute_lengths(segment: Column) -> Column:
        gap_len, match_len, part_len = (
            length(segment[name]) for name in ("gap", "whole", "part")
        )
        return struct(
            (gap_len + match_len).alias("advance"),
            match_len.alias("whole"),
            part_len.alias("length"),
        )

    matched = F.filter(segments, lambda segment: segment["part"].isNotNull())
    return when(
        prefilter & col("text").rlike(kind.pattern), transform(matched, compute_lengths)
    )


def _link_credential_parts(
    parts: DataFrame, kinds: Sequence[CredentialPattern], reach: int
) -> DataFrame:
    """Return the `key`, `start`, `rank` and `credential` of each part that belongs to a credential.

    This is a binned interval join. Each scope is split into bins of width `reach`, and a secret is
    joined only to parts in the bins within range, so the cost is linear even for a list of logins.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = f"(start - {margin}) div {reach}"
        last_bin = f"(end + {margin}) div {reach}"
        bins = expr(f"explode(sequence({first_bin}, {last_bin}))").alias("bin")
        return df.select("key", "scope", bins, struct(*_SPAN_FIELDS))

    secrets = explode_bins(parts.where(col("role") == SECRET), reach).toDF(
        "key", "scope", "bin", "own"
    )
    non_secrets = explode_bins(parts.where(col("role") != SECRET), 0).toDF(
        "key", "scope", "bin", "other"
    )
    confirming_pairs = [
        f"{kind.name} {role}" for kind in kinds for role in kind.confirmed_by
    ]
    confirms_secret = concat_ws(" ", "own.kind", "other.role").isin(confirming_pairs)
    linked = (
        secrets.join(non_secrets, ["key", "scope", "bin"])
        .where(
            f"greatest(own.start - other.end, other.start - own.end) BETWEEN 0 AND {reach}"
        )
        .groupBy("key", "own")
        .agg(
            collect_set("other").alias("others"),
            bool_or(confirms_secret).alias("confirmed"),
        )
    )
    return (
        linked.where("confirmed")
        .select("key", "own", explode(array_append("others", col("own"))).alias("part"))
        .groupBy("key", "part.start", "part.rank")
        .agg(F.min("own.start").alias("credential"))
    )
