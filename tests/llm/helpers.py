"""Small test corpora, reference implementations and reference tokenizers. All text is synthetic."""

from __future__ import annotations

import base64
import re
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from brackish.llm.jobs import tokenizer_file
from brackish.llm.vocabulary import Vocabulary
from tests.brute_force import components

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "It's 'quoted', we'll say;  they've   1,024\n\n\tÉtés\u00a0\u3000x\x00\x1c",
    "数学 🙂 عربى ½ e\u0301",
    "12 34 !?",
    "a <|endoftext|> b<|endoftext|><|endoftext|>'s <|endoftext",
    "a" * 70_001,
    " ".join(f"word{n % 977}" for n in range(70_000)),
]
# (doc_id, text) pairs, including a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_DOCUMENTS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "other"),
    (None, "one"),
    (None, None),
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "row key id node a b n fingerprint component_id ids decoded n_tokens piece length offset pool "
    "sequence_id shard slot lot fraction row_no _block score rejected lang_pred label metadata "
    "host path rule rules verdict vector digest links held_back gram odd.name"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))
    )


def make_embedding_df(spark: SparkSession, rows) -> DataFrame:
    ids, vectors = zip(*rows)
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def reference_component_ids(nodes, edges) -> dict:
    return {
        node: min(component)
        for component in components(nodes, edges)
        for node in component
    }


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_simhash_groups(documents) -> list[tuple]:
    hashes = {doc_id: reference_fingerprint(text) for doc_id, text in documents}
    edges = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    ]
    component_ids = reference_component_ids(hashes, edges)
    return [
        (doc_id, f"{hashes[doc_id]:016x}", component_ids[doc_id]) for doc_id in hashes
    ]


def packed_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@cache
def json_vocabulary() -> Vocabulary:
    return Vocabulary.from_json(tokenizer_file("json"))


@cache
def _json_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file("json")))


def json_token_ids(text: str | None) -> list[int]:
    return _json_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def rank_tokenizer(path: Path) -> tuple[Vocabulary, tiktoken.Encoding]:
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary.from_ranks(path), encoding
