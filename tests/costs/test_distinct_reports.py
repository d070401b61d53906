from datetime import datetime

from pyspark.sql.functions import col, xxhash64

from starmart.schema import CASE_REPORTS
from starmart.streaming.reports import DISTINCT_REPORTS_TABLE, append_deduplicated
from tests.costs.measuring import (
    generate_reports,
    count_shuffled_rows,
    capture_shuffles,
)
from tests.support import row_multiset, report, reports


def test_unique_reports_are_shuffled_once(spark, store):
    append_deduplicated(generate_reports(spark, 100), 0, store)
    batch = generate_reports(spark, 10_000).unionByName(generate_reports(spark, 200))
    with capture_shuffles(spark) as shuffles:
        append_deduplicated(batch, 1, store)
    assert 9_900 <= count_shuffled_rows("nama_kab", shuffles) < 11_000
    stored = store.read(DISTINCT_REPORTS_TABLE)
    assert row_multiset(stored, *CASE_REPORTS.names) == row_multiset(
        generate_reports(spark, 10_000)
    )
    assert stored.filter(col("row_hash") != xxhash64(*CASE_REPORTS.names)).isEmpty()


def test_batch_dates_and_hashes_are_computed_in_one_scan(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    append_deduplicated(generate_reports(spark, 10), 0, store)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    append_deduplicated(
        generate_reports(spark, 100).mapInArrow(count_rows, CASE_REPORTS), 1, store
    )
    assert rows_read.value == 3 * 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_deduplication_handles_empty_batches_and_all_null_rows(spark, store):
    recent, late = (report(received_at=datetime(year, 3, 1)) for year in (2021, 1999))
    batches = [[], [{}, {}, recent], [], [{}, recent, {"note": ""}, late, late]]
    for batch_id, rows in enumerate(batches):
        append_deduplicated(reports(spark, *rows), batch_id, store)
    stored = row_multiset(store.read(DISTINCT_REPORTS_TABLE), *CASE_REPORTS.names)
    assert stored == row_multiset(reports(spark, {}, recent, {"note": ""}, late))


def test_hash_collisions_do_not_drop_distinct_reports(spark, store):
    # The hash skips nulls, so rows with the same single count in different columns collide.
    columns = ("suspect_diisolasi", "suspect_discarded", "suspect_meninggal")
    rows = [report(base=None, **{column: 1}) for column in columns]
    append_deduplicated(reports(spark, rows[0]), 0, store)
    append_deduplicated(reports(spark, *rows), 1, store)
    stored = store.read(DISTINCT_REPORTS_TABLE)
    assert len(row_multiset(stored, "row_hash")) == 1
    assert row_multiset(stored, *CASE_REPORTS.names) == row_multiset(
        reports(spark, *rows)
    )
