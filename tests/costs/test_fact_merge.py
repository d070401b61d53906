from starmart.changes import fact_merge
from starmart.schema import MEASURES
from tests.costs.measuring import (
    generate_reports,
    count_shuffled_rows,
    capture_shuffles,
    generate_delete_revisions,
)
from tests.support import row_multiset


def test_unrevised_reports_are_aggregated_before_shuffle(spark, mart):
    staged = generate_reports(spark, 10_000)
    fact_merge.store_fact(staged, mart)
    with capture_shuffles(spark) as shuffles:
        fact_merge.merge_into_fact(
            staged, generate_delete_revisions(generate_reports(spark, 100)), mart
        )
    assert 100 <= count_shuffled_rows(MEASURES[0], shuffles) < 500
    assert row_multiset(mart.read("district_monthly"), "total") == {(4950,): 44}
