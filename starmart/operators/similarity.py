"""An exact edit-distance join that uses signature blocking to avoid comparing all pairs."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    floor,
    levenshtein,
    lit,
    substr,
    xxhash64,
)

from starmart.operators.joins import skew_join
from starmart.session import task_count
from starmart.workspace import spill

MAX_DISTANCE = 2

# More segments mean more signatures per string but fewer false positives.
_NUM_SEGMENTS = 8
_EDITED_SEGMENT_PAIRS = tuple(combinations(range(_NUM_SEGMENTS), 2))

# Possible length differences (query minus reference) in the first and second edited segments.
_LENGTH_DELTAS = tuple(
    (first, second)
    for first, second in product(range(-MAX_DISTANCE, MAX_DISTANCE + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_DISTANCE
)


def fuzzy_join(
    query_df: DataFrame, reference_df: DataFrame, crowd: int = 256
) -> DataFrame:
    """Return all pairs of strings in the same group that are at most two edits apart.

    Both inputs have distinct rows of ``group`` and ``text``, and ``query_df`` should be the smaller.
    Returns ``group``, ``wanted`` (the query string), ``offered`` (the reference string) and their
    Levenshtein ``distance`` in code points.

    Each reference string is split into eight segments. Two edits affect at most two of them, so a
    match has the other six intact: those before the edits keep their offset from the start, those
    after keep their offset from the end, and those between shift by up to two characters. Each pair
    of segments gives one signature, a hash of the other six, and only strings that share a
    signature are compared.

    Strings with a long common substring can all fall into one signature bucket. If a bucket has
    more than ``crowd`` reference strings, the two edited segments are split recursively until the
    bucket is small enough or its strings differ in only two characters. ``crowd`` therefore affects
    performance but never the result.
    """

    def init_signatures(df: DataFrame) -> DataFrame:
        return df.withColumns({"signature": xxhash64("group"), "rest": col("text")})

    pairs = _candidate_pairs(
        init_signatures(query_df), init_signatures(reference_df), crowd
    ).distinct()
    distance = levenshtein("wanted", "offered", MAX_DISTANCE)
    return pairs.withColumn("distance", distance).filter(col("distance") >= 0)


def _candidate_pairs(
    query_df: DataFrame, reference_df: DataFrame, crowd: int
) -> DataFrame:
    def filter_by_signature(
        entries: DataFrame, signatures: DataFrame, how: str = "semi"
    ) -> DataFrame:
        return skew_join(entries, signatures, ["signature"], how)

    probes = spill(_extend_signatures(query_df, _LENGTH_DELTAS))
    index = spill(
        filter_by_signature(
            _extend_signatures(reference_df, [(0, 0)]),
            probes.select("signature").distinct(),
        )
    )
    is_oversized = (count("*") > crowd) & (F.max(F.length("rest")) > MAX_DISTANCE)
    buckets = index.groupBy("signature").agg(is_oversized.alias("is_crowded"))
    oversized_buckets = buckets.filter("is_crowded").select("signature")

    def join_probes(entries: DataFrame) -> DataFrame:
        probe_side = probes.selectExpr("signature", "group", "text AS wanted")
        index_side = entries.selectExpr("signature", "group", "text AS offered")
        # Repeated strings are far larger in memory than on disk, so avoid a broadcast join.
        return (
            probe_side.hint("merge")
            .join(index_side, ["signature", "group"])
            .drop("signature")
        )

    if oversized_buckets.isEmpty():
        return join_probes(index)
    oversized_inputs = (
        filter_by_signature(side, oversized_buckets).distinct()
        for side in (probes, index)
    )
    direct_pairs = join_probes(filter_by_signature(index, oversized_buckets, "anti"))
    return direct_pairs.unionByName(_candidate_pairs(*oversized_inputs, crowd))


def _extend_signatures(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Hash six segments of ``rest`` into ``signature`` and keep the other two as the new ``rest``."""
    variants = (
        df.repartition(task_count(df.sparkSession))
        .select(
            "*", _explode_pairs(length_deltas).alias("first_growth", "second_growth")
        )
        .select("*", _explode_pairs(_EDITED_SEGMENT_PAIRS).alias("first", "second"))
    )
    first_delta = col("first_growth")
    total_delta = col("first_growth") + col("second_growth")
    length = F.length("rest") - total_delta

    def segment_start(segment: Column) -> Column:
        return floor(length.cast("bigint") * segment / _NUM_SEGMENTS).cast("int")

    first, second = col("first"), col("second")
    bounds = [
        lit(0),
        segment_start(first),
        segment_start(first + 1) + first_delta,
        segment_start(second) + first_delta,
        segment_start(second + 1) + total_delta,
        F.length("rest"),
    ]
    prefix, first_edited, middle, second_edited, suffix = (
        substr("rest", start + 1, end - start) for start, end in zip(bounds, bounds[1:])
    )
    # Drop variants in which a segment would have a negative length.
    valid_variants = variants.filter(
        (length >= 0) & (bounds[1] <= bounds[2]) & (bounds[3] <= bounds[4])
    )
    return valid_variants.select(
        "group",
        "text",
        xxhash64("signature", length, first, second, prefix, middle, suffix).alias(
            "signature"
        ),
        concat(first_edited, second_edited).alias("rest"),
    )


def _explode_pairs(pairs: Sequence[tuple[int, int]]) -> Column:
    return expr(f"inline(array({', '.join(f'struct{pair}' for pair in pairs)}))")
