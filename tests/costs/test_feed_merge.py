from starmart.changes import feed_merge
from starmart.session import settings
from starmart.workspace import spill
from tests.costs.measuring import generate_reports, capture_shuffles
from tests.support import make_response_body, report, response, responses


def test_response_bodies_from_many_files_are_sorted_by_multiple_tasks(spark, store):
    feed_merge.store_history(generate_reports(spark, 8), store)
    response_rows = (
        response(n, make_response_body(report(kode_kab=str(n))), f"url {n}")
        for n in range(1, 25)
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        feed = spill(responses(spark, *response_rows))
    # With Spark's 4 MB open cost per file, a single core would get all files in one partition.
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}), capture_shuffles(
        spark
    ) as shuffles:
        feed_merge.merge_feed(feed, store)
    assert [shuffle.senders for shuffle in shuffles if "body:" in shuffle.fields] == [6]
    counts_by_origin = store.read(feed_merge.HISTORY_TABLE).groupBy("from_feed").count()
    assert dict(counts_by_origin.collect()) == {True: 24, False: 2}
