from starmart.changes import curation
from starmart.session import settings
from starmart.workspace import small_task_settings, spilled
from tests.costs.measuring import (
    generate_reports,
    count_scanned_rows,
    capture_scans,
    capture_shuffles,
    generate_delete_revisions,
)
from tests.support import REGISTER_SCHEMA, row_multiset, table


def test_unique_unrevised_reports_are_shuffled_only_for_register_join(
    spark, store, mart
):
    staged = generate_reports(spark, 10_000).unionByName(generate_reports(spark, 50))
    revisions = generate_delete_revisions(generate_reports(spark, 100))
    register = table(spark, REGISTER_SCHEMA, [("0",), ("1",)])
    with capture_shuffles(spark) as shuffles:
        curation.curate_mart(staged, revisions, register, store, mart)
    full_row_counts = [
        shuffle.rows
        for shuffle in shuffles
        if "site_code:" in shuffle.fields and "nama_kab:" in shuffle.fields
    ]
    assert 10_000 <= sum(full_row_counts) < 11_000
    outcomes = store.read(curation.OUTCOMES_TABLE).groupBy("outcome").count()
    assert dict(outcomes.collect()) == {
        "curated": 4950,
        "unknown_district": 4950,
        "repeated": 50,
        "revised": 100,
    }


def test_scans_reports_twice_and_outcomes_once(spark, store, mart):
    store.replace(
        "staged", generate_reports(spark, 1000).unionByName(generate_reports(spark, 50))
    )
    revisions = generate_delete_revisions(generate_reports(spark, 100))
    register = table(spark, REGISTER_SCHEMA, [("0",), ("1",)])
    with capture_scans(spark) as scans:
        curation.curate_mart(store.read("staged"), revisions, register, store, mart)
    assert count_scanned_rows(store.path("staged"), scans) == 2 * 1050
    assert count_scanned_rows(store.path(curation.OUTCOMES_TABLE), scans) == 1050


def test_filter_on_partitioned_spill_prunes_partitions(spark, store):
    df = table(
        spark, "n bigint, level string", [(1, "a"), (2, "b"), (2, "b"), (3, None)]
    )
    with spilled(df.coalesce(1), by="level") as materialized, capture_scans(
        spark
    ) as scans:
        store.replace("part", materialized.filter("level = 'b'"))
        assert row_multiset(materialized) == row_multiset(df)
    assert [scan.rows for scan in scans] == [2]


def test_small_task_settings_never_increase_partition_sizes(spark):
    scan_conf = "spark.sql.files.maxPartitionBytes"
    shuffle_conf = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {scan_conf: "1GB", shuffle_conf: "512k"}), small_task_settings(
        spark
    ):
        assert (spark.conf.get(scan_conf), spark.conf.get(shuffle_conf)) == (
            str(16 << 20),
            "512k",
        )
