"""Feed monitoring: freshness, schema drift and restated counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    stack,
    struct,
    when,
    zeroifnull,
)

from starmart.feed.flatten import count_fields
from starmart.feed.history import get_run_dates
from starmart.feed.records import standard_records
from starmart.feed.responses import RESPONSE_ORDER, record_count
from starmart.operators.joins import skew_join, null_safe_join
from starmart.operators.numbering import add_row_numbers
from starmart.operators.reshape import sum_measures, unpivot_by_catalog
from starmart.schema import MEASURES
from starmart.workspace import spill


def compute_freshness(responses: DataFrame) -> DataFrame:
    """Return each URL's fetch and failure counts, latest usable response and staleness in days."""
    sort_key = struct(*RESPONSE_ORDER, "run_date")
    success_stats = (
        responses.filter(record_count() > 0)
        .groupBy("url")
        .agg(count("*").alias("successes"), F.max(sort_key).alias("last_good"))
    )
    is_after_last_success = isnull("last_good") | (sort_key > col("last_good"))
    # This second scan does not read the body column.
    fetch_stats = (
        skew_join(responses.drop("body"), success_stats, ["url"], "left")
        .groupBy("url", "successes", "last_good")
        .agg(
            count("*").alias("fetches"),
            count_if(is_after_last_success).alias("failures_since"),
        )
    )
    latest_run = responses.select(F.max("run_date")).scalar()
    return fetch_stats.select(
        "url",
        "fetches",
        (col("fetches") - zeroifnull("successes")).alias("failures"),
        col("last_good.response_id").alias("last_good_id"),
        col("last_good.run_date").alias("last_good_run"),
        datediff(latest_run, "last_good.run_date").alias("stale_days"),
        "failures_since",
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count records per run date, field and JSON type, and compare with the previous run date.

    ``change`` is ``first``, ``added``, ``removed`` or ``kept``; a field that changes type shows
    as one removal and one addition. Only run dates with a usable response are included.
    """
    field_counts = count_fields(responses, by=["run_date"])
    run_dates = lit(get_run_dates(field_counts)).cast("array<date>")
    next_run_date = get(
        run_dates, array_position(run_dates, col("run_date")).cast("int")
    )
    records = col("records")
    zero = lit(0).cast("bigint")
    # Emit each count twice: for its own run date, and as the next run date's previous count.
    stacked = stack(lit(2), "run_date", records, zero, next_run_date, zero, records)
    compared = (
        field_counts.filter(~col("kind").isin("object", "null"))
        .select(
            array_join("path", ".").alias("field"),
            replace("kind", lit("integer"), lit("number")).alias("json_type"),
            stacked.alias("run_date", "records", "previous_records"),
        )
        .filter(isnotnull("run_date"))
        .groupBy("run_date", "field", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.sum("previous_records").alias("previous_records"),
        )
    )
    is_first_run = col("run_date") == get(run_dates, 0)
    previous = col("previous_records")
    change = (
        when(is_first_run, "first")
        .when(previous == 0, "added")
        .when(records == 0, "removed")
        .otherwise("kept")
    )
    return compared.withColumns(
        {"previous_records": when(~is_first_run, previous), "change": change}
    )


def diff_snapshots(responses: DataFrame) -> DataFrame:
    """Return the district counts that each snapshot ``added``, ``removed`` or ``restated``.

    Each usable response is aggregated by district and raw date string, then compared with the
    previous usable response for the same URL.
    """
    snapshot_keys = ["url", *RESPONSE_ORDER]
    district_date_cols = [
        col("kode_kab").alias("district_id"),
        col("tanggal").alias("date"),
    ]
    records = standard_records(responses, keep=snapshot_keys)
    totals = spill(
        sum_measures(records, [*snapshot_keys, *district_date_cols], MEASURES)
    )

    # Use global row numbers to find each snapshot's predecessor without a per-URL window.
    numbered, _ = add_row_numbers(
        totals.select(*snapshot_keys).distinct(), snapshot_keys, "place"
    )
    predecessors = numbered.select(
        "url", (col("place") + 1).alias("place"), col("response_id").alias("older_id")
    )
    pairs = numbered.join(predecessors, ["url", "place"]).select(
        "response_id", "older_id"
    )

    def build_join_side(alias: str, id_column: str) -> DataFrame:
        measures = struct(*MEASURES).alias(alias)
        df = totals.select(
            col("response_id").alias(id_column), "district_id", "date", measures
        )
        return df.join(pairs, id_column).drop("older_id")

    join_keys = ["response_id", "district_id", "date"]
    joined = null_safe_join(
        build_join_side("new", "response_id"),
        build_join_side("old", "older_id"),
        join_keys,
        "full",
    )
    change = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .otherwise("restated")
    )
    unpivoted = unpivot_by_catalog(
        joined.filter(~col("old").eqNullSafe(col("new"))),
        [*join_keys, change.alias("change")],
        old_total="old.{column}",
        new_total="new.{column}",
    )
    is_changed = (col("change") != "restated") | ~col("old_total").eqNullSafe(
        col("new_total")
    )
    return unpivoted.filter(is_changed).select(
        *join_keys, "case_id", "change", "old_total", "new_total"
    )
