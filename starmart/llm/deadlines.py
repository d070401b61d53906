"""Earliest-deadline-first (EDF) scheduling of unit-length jobs without a sequential slot scan.

Running the highest-priority released job in each slot is equivalent to assigning each job, in
priority order, to the first free slot at or after its release time. The *set* of slots occupied by
a set of jobs is independent of their order and can be computed from running sums. Jobs are
therefore ranked, and the slots of each *band* (a contiguous range of ranks) are recursively split
among sub-bands until each band is small enough to schedule sequentially. The number of passes is
logarithmic in the number of jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_remove,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    greatest,
    inline_outer,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from starmart.llm.expressions import let, integer_divide
from starmart.operators.numbering import add_row_numbers
from starmart.workspace import spill

_FAN_OUT = 16


def earliest_deadline_first(
    jobs: DataFrame, tie_breakers: Sequence[str], band_jobs: int = 512, span: int = 4096
) -> DataFrame:
    """Add each job's scheduled ``slot``. ``release`` and ``deadline`` must be non-null.

    Jobs with equal deadlines are ordered by the ``tie_breakers`` columns, and a slot is idle only
    if no job is pending. Jobs are assigned in bands of ``band_jobs``, and running sums are computed
    over chunks of at most ``span`` rows. Neither setting affects the result.
    """
    ranked, job_count = add_row_numbers(jobs, ["deadline", *tie_breakers], "rank")
    ranked = ranked.withColumn("rank", col("rank") - 1)
    width = band_jobs
    while width < job_count:
        width *= _FAN_OUT
    slots = _get_occupied_slots(ranked, span)
    while width > band_jobs:
        width //= _FAN_OUT
        slots = _assign_slots_to_bands(ranked, slots, width, span)
    return _assign_jobs_to_slots(ranked, slots, band_jobs).select(*jobs.columns, "slot")


def _get_occupied_slots(jobs: DataFrame, span: int) -> DataFrame:
    """Return every occupied ``slot``, with ``band`` initialised to 0."""
    arrivals, _ = add_row_numbers(
        jobs.select("release", "rank"), ["release", "rank"], "number"
    )
    row_number = col("number")
    arrivals = arrivals.withColumn("piece", integer_divide(row_number, span))
    gap = col("release") - row_number
    chunks = arrivals.groupBy("piece").agg(F.max(gap).alias("gap"))
    chunks = chunks.withColumn(
        "gap", F.max("gap").over(_preceding_rows(Window.orderBy("piece")))
    )
    max_gap = greatest(
        "gap", F.max(gap).over(Window.partitionBy("piece").orderBy(row_number))
    )
    slots = arrivals.join(chunks, "piece").select((row_number + max_gap).alias("slot"))
    return spill(slots.withColumn("band", lit(0).cast("long")))


def _assign_slots_to_bands(
    jobs: DataFrame, slots: DataFrame, width: int, span: int
) -> DataFrame:
    """Split each band into sub-bands of ``width`` ranks and assign each slot to a sub-band.

    For each cut point between sub-bands, the *surplus* is the running count of slots minus that of
    released jobs ranked before the cut. Those jobs skip exactly the slots where the surplus reaches
    a new maximum.
    """
    cuts = range(1, _FAN_OUT)
    sub_band = integer_divide(col("rank"), width)
    part = col("part")
    releases = jobs.select(
        integer_divide(sub_band, _FAN_OUT).alias("band"),
        col("release").alias("slot"),
        (sub_band % _FAN_OUT).alias("part"),
    )
    deltas = {cut: coalesce(-(part < cut).cast("int"), lit(1)) for cut in cuts}
    chunk_window = Window.partitionBy("band", "piece").orderBy("slot")
    events = spill(
        releases.unionByName(slots, allowMissingColumns=True)
        .groupBy("band", "slot")
        .agg(
            bool_or(part.isNull()).alias("is_own"),
            *(F.sum(delta).alias(f"step{cut}") for cut, delta in deltas.items()),
        )
        .withColumn("piece", integer_divide(col("slot"), span))
        .withColumns(
            {f"surplus{cut}": F.sum(f"step{cut}").over(chunk_window) for cut in cuts}
        )
    )

    prior_chunks = _preceding_rows(Window.partitionBy("band").orderBy("piece"))

    def get_backlog(cut: int) -> Column:
        base = col(f"base{cut}")
        peak = greatest(F.max(base + col(f"high{cut}")).over(prior_chunks), lit(0))
        return (peak - base).alias(f"waiting{cut}")

    def is_skipped(cut: int) -> Column:
        peak = greatest(
            F.max(f"surplus{cut}").over(_preceding_rows(chunk_window)), f"waiting{cut}"
        )
        return (col(f"surplus{cut}") > peak).cast("int")

    backlogs = (
        events.groupBy("band", "piece")
        .agg(
            *(F.sum(f"step{cut}").alias(f"step{cut}") for cut in cuts),
            *(F.max(f"surplus{cut}").alias(f"high{cut}") for cut in cuts),
        )
        .withColumns(
            {
                f"base{cut}": zeroifnull(F.sum(f"step{cut}").over(prior_chunks))
                for cut in cuts
            }
        )
        .select("band", "piece", *map(get_backlog, cuts))
    )
    band = sum(map(is_skipped, cuts), col("band") * _FAN_OUT)
    assigned = events.join(backlogs, ["band", "piece"]).select(
        "slot", "is_own", band.alias("band")
    )
    return spill(assigned.filter("is_own").drop("is_own"))


def _assign_jobs_to_slots(jobs: DataFrame, slots: DataFrame, width: int) -> DataFrame:
    """Assign each job, in rank order, to its band's first free slot at or after its release."""

    def assign_job(acc: Column, job: Column) -> Column:
        def occupy(slot: Column) -> Column:
            free = array_remove(acc["free"], slot)
            taken = array_append(acc["taken"], slot)
            return struct(free.alias("free"), taken.alias("taken"))

        return let(
            array_min(F.filter(acc["free"], lambda slot: slot >= job["release"])),
            occupy,
        )

    queue = sort_array(collect_list(struct("rank", *jobs.drop("rank").columns)))
    queues = jobs.groupBy(integer_divide(col("rank"), width).alias("band")).agg(
        queue.alias("job")
    )
    bands = queues.join(
        slots.groupBy("band").agg(collect_list("slot").alias("free")), "band"
    )
    initial = struct("free", array().cast("array<long>").alias("taken"))
    assigned = bands.withColumn(
        "slot", aggregate("job", initial, assign_job, lambda acc: acc["taken"])
    )
    return assigned.select(inline_outer(arrays_zip("job", "slot"))).select(
        "job.*", "slot"
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
