"""Test periodic run detection against a brute-force reference. All texts are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brackish.llm import jobs
from brackish.llm.lyndon import lyndon_array, maximal_repetitions
from brackish.llm.ragged import RaggedArray
from brackish.llm.runs import cut_repeats, find_runs, find_word_runs
from tests.helpers import assert_rows, final_plan, make_df, collect_rows
from tests.llm import helpers

SYMBOLS = st.integers(1, 4).flatmap(
    lambda k: st.lists(st.integers(0, k - 1), max_size=60)
)


def reference_runs(words, min_words=12):
    """Return (start, length, period) for every run, trying all periods in ascending order."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate([[0], word_ids[period:] == word_ids[:-period], [0]])
        spans = np.flatnonzero(np.diff(matches)).reshape(-1, 2) + [0, period]
        for start, end in spans[
            np.diff(spans)[:, 0] >= max(min_words, 2 * period)
        ].tolist():
            periods.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    longest = max(runs, key=lambda run: run[1], default=None)
    longest = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    return (
        doc_id,
        len(runs),
        *longest,
        *(sha256(t.encode()).hexdigest() for t in (runs_csv, collapsed)),
    )


def fibonacci_word(length):
    previous, current = "b", "a"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=400, deadline=None, derandomize=True)
@given(SYMBOLS)
def test_lyndon_array_finds_longest_lyndon_word_at_each_position(symbols):
    def is_lyndon(word):
        return all(word < word[shift:] + word[:shift] for shift in range(1, len(word)))

    suffixes = [symbols[start:] for start in range(len(symbols))]
    expected = [max(n for n in range(len(s) + 1) if is_lyndon(s[:n])) for s in suffixes]
    assert lyndon_array(np.array(symbols, int)).tolist() == expected


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(SYMBOLS, min_size=1, max_size=4), st.integers(2, 13))
def test_block_runs_match_per_text_runs(texts, min_words):
    block = RaggedArray.of_lengths(
        np.array(sum(texts, []), np.int32), [*map(len, texts)]
    )
    expected = [
        [offset + start, period, length]
        for offset, text in zip(block.offsets, texts)
        for start, length, period in reference_runs(text, min_words)
    ]
    assert find_word_runs(block, min_words).tolist() == expected


def test_long_extensions_avoid_quadratic_time():
    symbols = np.array([0] * 200_000 + [1] + [0] * 200_001)
    assert maximal_repetitions(symbols).tolist() == [
        [0, 1, 200_000],
        [200_001, 1, 200_001],
    ]


def test_nested_and_overlapping_runs_are_collapsed(spark):
    text = "Go!\n" + ("la " * 12 + "di\tda ") * 2 + "la End"
    (row,) = find_runs(make_df(spark, "text string", [(text,)])).collect()
    assert row.runs == [(1, 12, 1), (1, 29, 14), (15, 12, 1)]
    assert row.collapsed == "Go! la di da End"


def test_highly_repetitive_texts_match_brute_force(spark):
    rng = random.Random(11)
    thue_morse = ["ab"[number.bit_count() % 2] for number in range(4096)]
    texts = [fibonacci_word(2000), thue_morse, ["é\u00a0", "É"] * 6, ["x"] * 11]
    texts += [rng.choices("ab", [9, 1], k=rng.randrange(300)) for _ in range(40)]
    rows = [(doc_id, " \r\n".join(words)) for doc_id, words in enumerate(texts)]
    report = jobs.run_report(make_df(spark, "doc_id bigint, text string", rows))
    assert_rows(
        report, [reference_report(doc_id, split_words(text)) for doc_id, text in rows]
    )


def test_cut_repeats_preserves_surrounding_whitespace(spark):
    def reference_cut_repeats(text):
        runs = reference_runs(split_words(text))
        dropped = {
            start + i for start, length, period in runs for i in range(period, length)
        }
        segments = re.findall(r"\s*\S+|\s+", text, re.ASCII)
        return "".join(
            segment for i, segment in enumerate(segments) if i not in dropped
        )

    def make_text(rng):
        words = rng.choices(["é", "b\u00a0", ""], [12, 1, 1], k=rng.randrange(120))
        return "".join(word + rng.choice([" ", "\r\n", "\t\v\f"]) for word in words)[
            :-1
        ]

    repeated = "Go!\n" + "la di " * 7 + "\n\n  End "
    assert reference_cut_repeats(repeated) == "Go!\nla di \n\n  End "
    texts = [
        repeated,
        "x " * 6 + "x",
        "x " * 6 + "x",
        *(make_text(random.Random(n)) for n in range(200)),
    ]
    result = cut_repeats(make_df(spark, "text string", zip(texts)))
    assert_rows(result, [(text, reference_cut_repeats(text)) for text in texts])
    assert "Exchange" not in final_plan(result)


def test_cut_repeats_changes_only_runs_in_edge_case_rows(spark):
    documents = helpers.make_edge_case_documents(spark).withColumnRenamed(
        "a", "shortened"
    )
    repeated = helpers.EDGE_CASE_TEXTS[-1]
    collapsed = " ".join(repeated.split()[:977])
    expected = [
        (n, "mine", collapsed if text == repeated else text)
        for n, text in helpers.EDGE_CASE_DOCUMENTS
    ]
    assert_rows(cut_repeats(documents).select("doc_id", "key", "shortened"), expected)
    assert collect_rows(
        cut_repeats(documents.where("text = ''")).select("shortened")
    ) == [("",)]
    assert collect_rows(cut_repeats(documents.limit(0))) == []


def test_find_runs_handles_edge_case_rows_and_empty_input(spark):
    documents = helpers.make_edge_case_documents(spark).withColumnRenamed("a", "runs")
    result = find_runs(documents)
    assert result.columns == [*documents.drop("runs").columns, "runs", "collapsed"]
    rows = collect_rows(result.select("doc_id", "text", "runs", "collapsed"))
    assert_rows([row[:2] for row in rows], helpers.EDGE_CASE_DOCUMENTS)
    for _, text, runs, collapsed in rows:
        words = split_words(text)
        assert runs == [{"start": 0, "length": 70_000, "period": 977}] * (
            len(words) == 70_000
        )
        assert collapsed == " ".join(words[:977])
    assert collect_rows(find_runs(documents.limit(0))) == []
    with pytest.raises(ValueError, match="two words"):
        find_runs(documents, min_words=1)


def test_job_matches_brute_force_without_shuffle(spark, small_data):
    texts = helpers.read_table_rows(small_data, "documents", "doc_id", "text")
    report = jobs.periodic_runs(spark, small_data)
    assert_rows(
        report, [reference_report(doc_id, split_words(text)) for doc_id, text in texts]
    )
    assert "Exchange" not in final_plan(report)
