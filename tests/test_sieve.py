import pytest

from starmart.operators.sieve import sift
from tests.support import row_multiset, table


@pytest.mark.parametrize("words", [1, 64, 1 << 20])
def test_no_false_negatives_or_lost_rows_at_any_filter_size(spark, words):
    df = spark.range(4000).selectExpr("id", "nullif(id % 2000, 0) AS key")
    unmatched_df, candidates_df = sift(df, df.filter("id < 500"), ["key"], words)
    assert row_multiset(unmatched_df) + row_multiset(candidates_df) == row_multiset(df)
    assert all(key is not None and key >= 500 for _, key in row_multiset(unmatched_df))


def test_keys_of_different_types_still_match(spark):
    df = table(spark, "a string, n bigint", [("x", 1), ("y", 1)])
    unmatched_df, candidates_df = sift(
        df, table(spark, "a string, n int", [("x", 1)]), ["a", "n"]
    )
    assert (row_multiset(unmatched_df), row_multiset(candidates_df)) == (
        row_multiset([("y", 1)]),
        row_multiset([("x", 1)]),
    )
