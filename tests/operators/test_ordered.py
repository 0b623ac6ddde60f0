import random

import pytest
from pyspark.sql.functions import col

from brackish.operators.ordered import fill_updown, number_rows, sort_into_blocks
from brackish.session import session_settings
from tests.brute_force import group_by_key
from tests.helpers import assert_rows, make_df, collect_rows

COLUMNS = "key string, place bigint, a int, b int"


@pytest.fixture(scope="module")
def rows():
    """Return rows with a hot key, a null key, and negative, sparse and extreme sort values."""
    rng = random.Random(3)
    positions = [*rng.sample(range(-300, 900), 400), -(2**63), 2**63 - 1]
    keys = ["hot"] * 12 + [None, None, "", *"abcdefghijklmnopqrstuvw"]

    def sample_value(non_null_rate):
        return rng.randrange(1000) if rng.random() < non_null_rate else None

    return [
        (rng.choice(keys), position, sample_value(0.3), sample_value(0.02))
        for position in positions
    ]


@pytest.fixture(params=[1, 7, 40])
def blocks(spark, request):
    """Pin the shuffle partition count so that every sort produces this many blocks."""
    settings = {
        "spark.sql.shuffle.partitions": str(request.param),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield request.param


def test_row_numbering_is_independent_of_block_size(spark, rows, blocks):
    expected = []
    for key, group_rows in group_by_key(rows, 1).items():
        max_a = max((a for _, a, _ in group_rows if a is not None), default=None)
        expected += [
            (*key, *row, i, len(group_rows), max_a)
            for i, row in enumerate(sorted(group_rows), 1)
        ]
    shuffled_df = make_df(spark, COLUMNS, rows).repartition(5)
    assert_rows(
        number_rows(shuffled_df, ["key"], ["place"], {"top": col("a")}), expected
    )


@pytest.mark.parametrize(
    "blocks, limit", [(40, 1), (7, 32), (1, 2**20)], indirect=["blocks"]
)
def test_fill_is_independent_of_block_size(spark, rows, blocks, limit):
    expected = []
    for key, group_rows in group_by_key(rows, 1).items():
        group_rows.sort()
        for i, (position, *_) in enumerate(group_rows):
            candidates = group_rows[i:] + group_rows[:i][::-1]
            fill_values = [
                next((row[c] for row in candidates if row[c] is not None), None)
                for c in (1, 2)
            ]
            expected.append((*key, position, *fill_values))
    shuffled_df = make_df(spark, COLUMNS, rows).repartition(5)
    assert_rows(fill_updown(shuffled_df, ["key"], ["a", "b"], "place", limit), expected)


@pytest.mark.parametrize("blocks", [12], indirect=True)
@pytest.mark.parametrize("place", ["id", "id * 1000000", "id * id * id * id"])
def test_hot_key_is_partitioned_evenly_regardless_of_id_spacing(spark, blocks, place):
    df = spark.range(6000).selectExpr(
        "id",
        "IF(id < 3000, -1, id) AS key",
        f"{place} AS place",
        "IF(id = 2000, 1, NULL) AS a",
    )
    hot_key_df = sort_into_blocks(df, ["key", "place"]).where("key = -1")
    block_sizes = [
        size for _, size in collect_rows(hot_key_df.groupBy("_block").count())
    ]
    assert len(block_sizes) <= blocks
    assert max(block_sizes) <= 2 * 6000 / blocks

    filled_df = fill_updown(df, ["key"], ["a"], "place", max_window_rows=1000)
    numbered_df = number_rows(filled_df, ["key"], ["place"]).where("key = -1")
    assert_rows(
        numbered_df.select("id", "row_no", "a"), [(i, i + 1, 1) for i in range(3000)]
    )


def test_fill_prefers_backfill_and_is_idempotent(spark):
    rows = [("k", position, a) for position, a in enumerate([None, 1, None, 2, None])]
    sparse_df = make_df(spark, "key string, place int, a int", rows)
    filled_df = fill_updown(sparse_df, ["key"], ["a"], "place")
    expected = [("k", position, a) for position, a in enumerate([1, 1, 2, 2, 2])]
    assert_rows(filled_df, expected)
    assert_rows(fill_updown(filled_df, ["key"], ["a"], "place"), expected)
