"""Jobs that run the corpus operators on a data directory with production settings.

Each job reads full tables and returns compact audit rows, with digests in place of large values.
An empty input table produces an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from brackish.llm import (
    bpe,
    credentials,
    language,
    merkle,
    neighbours,
    packing,
    page_outcomes,
    quality,
    sharding,
    simhash,
    urls,
)
from brackish.llm.embedding_dedup import group_similar_embeddings
from brackish.llm.runs import cut_repeats, find_runs
from brackish.llm.token_counts import count_tokens
from brackish.llm.vocabulary import ID_BYTES, Vocabulary
from brackish.sources import files

TOKENIZER = "byte_bpe_50k"
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
MIN_COSINE = 0.9
NEIGHBOURS = 5
QUERY_STRIDE = 50
MIN_QUALITY = 0.7
QUALITY_METADATA = ("n_chars",)
SHARDS = 24
TOKEN_LIMIT = 512
MIN_RUN_WORDS = 12
MANIFEST_FANOUT = 3
URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = f"{data_dir}/{table}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} has no {table}.parquet")
    return spark.read.parquet(path)


def tokenizer_file(suffix: str, tokenizer_dir: str | None = None) -> Path:
    """Return the tokenizer file path under `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    filename = f"{TOKENIZER}.{suffix}"
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(
            f"pass the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return Path(directory, filename)


def held_out() -> Column:
    """Return a boolean column flagging the 25% of documents held out from all model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def train_quality_model(
    documents: DataFrame, labels: DataFrame
) -> quality.QualityModel:
    return quality.fit_quality_model(
        documents, labels.where(~held_out()), QUALITY_METADATA
    )


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit_language_model(documents.where(~held_out()))


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 2048-token sequences and its token id checksum."""
    vocabulary = Vocabulary.from_json(tokenizer_file("json", tokenizer_dir))
    chunks = packing.chunk_documents(documents, vocabulary)
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run go to the first. Its four columns are null if there are no runs.
    """
    longest_run = expr(
        "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1)"
    )
    run_lines = F.transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return (
        find_runs(documents.select("doc_id", "text"), MIN_RUN_WORDS)
        .withColumn("longest", longest_run)
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period AS exponent_milli"),
            sha2(concat_ws("", run_lines), 256).alias("runs_sha256"),
            sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def verification_report(documents: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Build the documents' manifest and verify a copy against it, with a digest of each proof."""
    manifest = merkle.build_manifest(documents, fanout=MANIFEST_FANOUT)
    siblings = F.transform("proof", lambda step: concat(step["left"], step["right"]))
    proof_digest = sha2(concat_ws("", siblings), 256).alias("proof_sha256")
    return merkle.verify(manifest, copy_df).select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents transitively linked by a SimHash Hamming distance <= 3."""
    documents = read(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return packing_manifest(read(spark, data_dir, "documents"), tokenizer_dir)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(tokenizer_file("tiktoken", tokenizer_dir))
    return bpe.round_trip(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        expr(f"octet_length(ids) div {ID_BYTES} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings linked by a cosine similarity of at least 0.9, keeping one per group."""
    return group_similar_embeddings(read(spark, data_dir, "embeddings"), MIN_COSINE)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours for each id divisible by 50."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.where(col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search_index(
        neighbours.build_index(embeddings), queries, NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training split's labels and score every document."""
    documents = read(spark, data_dir, "documents")
    model = train_quality_model(documents, read(spark, data_dir, "labels"))
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(documents, model).select(
        "doc_id", held_out(), "score", predicted
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    long_suffixes: Sequence[str] = urls.MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's low-quality page count.

    The page classifier is trained on the labelled documents in `data_dir`. `long_suffixes` lists
    the multi-label public suffixes, such as co.uk.
    """
    train_labels = read(spark, data_dir, "labels").where(~held_out())
    classifier = page_outcomes.fit_page_classifier(
        read(spark, data_dir, "documents"), train_labels
    )
    low_quality = page_outcomes.is_low_quality(classifier, MIN_QUALITY).alias("bad")
    pages = files.materialize(
        read(spark, data_dir, "pages").select("page_id", "url", low_quality)
    )
    rules = urls.create_rule_table(spark, URL_RULES)
    return urls.classify_urls(pages, rules, long_suffixes=long_suffixes).drop(
        "url", "bad"
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 24 shards, balanced by row count and stratified by source."""
    text = coalesce("text", lit(""))
    # Record size is text plus an 8-byte id. Compute it at scan time to avoid shuffling the text.
    record_size = (octet_length(text).cast("bigint") + 8).alias("size")
    documents = read(spark, data_dir, "documents")
    doc_stats = documents.select(
        "doc_id", "source", record_size, crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(doc_stats, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than 512 tokens."""
    vocabulary = Vocabulary.from_json(tokenizer_file("json", tokenizer_dir))
    return count_tokens(read(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language identifier on the training split and predict every document's language."""
    documents = read(spark, data_dir, "documents")
    return language.identify_language(
        documents, train_language_model(documents)
    ).select("doc_id", held_out(), "lang_pred", "score", "rejected", "cross_entropy")


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periodic runs (consecutive repeats) of at least 12 words in each document."""
    return run_report(read(spark, data_dir, "documents"))


def verified_manifest(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """Build a Merkle proof for every document and verify the copy in `copy_dir` against the root.

    Without `copy_dir`, the documents in `data_dir` are read again and verified.
    """
    documents = read(spark, data_dir, "documents")
    return verification_report(
        documents, read(spark, copy_dir or data_dir, "documents")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of strong-pattern matches.

    A strong pattern's span covers the full match, so an assignment's span starts at its key name.
    """
    strong_kinds = [pattern.name for pattern in credentials.STRONG_PATTERNS]

    def to_span(secret: Column) -> Column:
        start = when(secret.kind.isin(strong_kinds), secret.match_start).otherwise(
            secret.start
        )
        rank = array_position(
            lit([pattern.name for pattern in credentials.ALL_PATTERNS]), secret.kind
        )
        fields = {"start": start, "rank": rank, "end": secret.end, "kind": secret.kind}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", texts)

    secrets_df = credentials.find_secrets(read(spark, data_dir, "documents"))
    return secrets_df.withColumn(
        "secrets", sort_array(F.transform("secrets", to_span))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def shortened_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with each periodic run collapsed to its first period."""
    return _rewrite_texts(read(spark, data_dir, "documents"), cut_repeats, "shortened")


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with every detected credential span redacted."""

    def redact(documents: DataFrame) -> DataFrame:
        return credentials.redact_secrets(credentials.find_secrets(documents))

    return _rewrite_texts(read(spark, data_dir, "documents"), redact, "redacted")


def changed_documents(
    spark: SparkSession, data_dir: str, copy_dir: str | None = None
) -> DataFrame:
    """List the document ids added, removed or altered in `copy_dir` by diffing the two manifests.

    Without `copy_dir`, `data_dir` is compared with itself.
    """
    corpora = (
        read(spark, path, "documents") for path in (data_dir, copy_dir or data_dir)
    )
    return merkle.diff_manifests(*map(merkle.build_manifest, corpora))


def _rewrite_texts(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame], output_col: str
) -> DataFrame:
    """Replace `text` with the transform's `output_col`, updating any `n_chars` on changed rows."""
    # Alias pass-through columns by position so they cannot collide with the transform's columns.
    input_cols = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in input_cols else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    updates = {"text": col(output_col)}
    if "n_chars" in aliases:
        updates["n_chars"] = expr(
            f"IF({output_col} != text, length({output_col}), n_chars)"
        )
    return (
        transform(documents.toDF(*aliases))
        .withColumns(updates)
        .select(*aliases)
        .toDF(*documents.columns)
    )


JOBS = {
    job.__name__: job
    for job in (
        simhash_groups,
        packed_sequences,
        bpe_round_trip,
        embedding_duplicates,
        nearest_embeddings,
        quality_scores,
        url_verdicts,
        mixture_shards,
        document_token_counts,
        document_languages,
        periodic_runs,
        verified_manifest,
        secret_spans,
        shortened_documents,
        redacted_documents,
        changed_documents,
    )
}
