from starmart.quality.profile import profile_measures
from starmart.session import settings
from tests.costs.measuring import generate_reports, capture_shuffles
from tests.support import row_multiset


def test_each_province_is_aggregated_by_few_tasks_at_high_cardinality(spark):
    staged = generate_reports(spark, 501 * 40, kode_prov="id % 501")
    with capture_shuffles(spark) as shuffles:
        profile = profile_measures(staged)
    assert max(shuffle.rows for shuffle in shuffles) == 501 * 11 * 5
    assert row_multiset(profile, "row_count", "zeros", "maximum", "median") == {
        (40, 8, 4, 2): 501 * 11
    }


def test_skewed_province_is_aggregated_by_many_tasks(spark):
    staged = generate_reports(spark, 100_000, kode_prov="IF(id < 400, id, -1)")
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    with settings(spark, small_partition_conf), capture_shuffles(spark) as shuffles:
        profile_measures(staged)
    assert (
        max(shuffle.rows for shuffle in shuffles if "value:" in shuffle.fields)
        == (400 + 8 * 5) * 11
    )
