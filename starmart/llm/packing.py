"""Pack documents into training sequences of several allowed lengths, using best-fit decreasing.

A document is split only if it exceeds the maximum sequence length. Pieces are packed longest first,
each into the open sequence with the least remaining capacity that fits it. If none fits, a new
sequence is opened at the length with the lowest estimated cost per token, given the remaining
pieces. Finally, each sequence is resized to the cheapest length that holds its contents.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit, posexplode, sequence, struct

from starmart.functions.columns import named
from starmart.operators.numbering import add_row_numbers
from starmart.workspace import spill

_PACKED_SCHEMA = (
    "doc_id long, piece int, token_start long, n_tokens int, "
    "sequence_id long, offset int, capacity int"
)


def transformer_costs(
    lengths: Iterable[int], model_width: int = 4096, overhead: float = 64
) -> dict[int, float]:
    """Estimate the training cost of each sequence length, in token equivalents.

    Attention adds a term quadratic in the length, and every sequence has a fixed ``overhead``.
    """
    return {
        length: overhead + length * (1 + length / (6 * model_width))
        for length in lengths
    }


def pack_sequences(
    documents: DataFrame,
    costs: Mapping[int, float],
    order: Sequence[str] = (),
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack the ``n_tokens`` of each ``doc_id`` into sequences whose lengths are keys of ``costs``.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``token_start`` within the document,
    ``n_tokens``, ``sequence_id``, ``offset`` within the sequence, and the sequence's ``capacity``.

    Pieces are sorted by the ``order`` columns and then by id. Each shard of ``shard_pieces`` pieces
    is packed independently, which bounds task size and preserves the order across shards. A
    sequence's id is the smallest row number among its pieces. Ties go to the earlier piece and the
    sequence opened first.

    Documents with a null or non-positive length are dropped. Duplicate rows and null ids are packed
    normally, extra columns are ignored, and empty input produces empty output.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("give at least one positive length, each with a positive cost")
    costs, max_len, doc_len = dict(sorted(costs.items())), max(costs), col("total")
    doc_lengths = documents.select(
        struct(*map(named, order), lit(0)).alias("order"),
        col("doc_id").cast("long"),
        col("n_tokens").cast("long").alias("total"),
    )
    starts = sequence(lit(0), doc_len - 1, lit(max_len))
    # Spill first: sorting reads its input twice, and the lengths may be expensive to compute.
    pieces = (
        spill(doc_lengths)
        .filter(doc_len > 0)
        .select("*", posexplode(starts).alias("piece", "token_start"))
        .withColumn(
            "n_tokens", least(doc_len - col("token_start"), lit(max_len)).cast("int")
        )
    )
    numbered, _ = add_row_numbers(
        pieces, ["order", "doc_id", "total", "piece"], "place"
    )

    def pack_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_tokens", "descending"), ("place", "ascending")])
        bin_ids, offsets, capacities = pack_best_fit(
            table["n_tokens"].to_pylist(), costs
        )
        sequence_ids = np.full(len(capacities), np.iinfo(np.int64).max)
        np.minimum.at(sequence_ids, bin_ids, table["place"].to_numpy())
        return (
            table.drop_columns(["place", "shard"])
            .append_column("sequence_id", pa.array(sequence_ids[bin_ids]))
            .append_column("offset", pa.array(offsets, pa.int32()))
            .append_column("capacity", pa.array(capacities, pa.int32()).take(bin_ids))
        )

    shard = floor((col("place") - 1) / shard_pieces).alias("shard")
    shards = numbered.select(
        "doc_id", "piece", "token_start", "n_tokens", "place", shard
    )
    return shards.groupBy("shard").applyInArrow(pack_shard, _PACKED_SCHEMA)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack sizes given in descending order. Return their bin ids and offsets, and bin capacities."""
    ascending = sizes[::-1]
    prefix_sums = [0, *accumulate(ascending)]
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, loads, total_free = [], [], [], 0

    def cost_per_token(length: int, size: int, n_remaining: int) -> float:
        # Remaining pieces can fill the gap if they fit and are not needed to fill other open bins.
        gap = length - size
        fill_tokens = (
            prefix_sums[bisect_right(ascending, gap, 0, n_remaining)] - total_free
        )
        return costs[length] / (size + min(gap, max(fill_tokens, 0)))

    for i, size in enumerate(sizes, start=1):
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free, bin_id = open_bins.pop(best_fit)
        else:
            feasible = (length for length in costs if length >= size)
            free = min(
                feasible,
                key=partial(cost_per_token, size=size, n_remaining=len(sizes) - i),
            )
            bin_id = len(loads)
            loads.append(0)
            total_free += free
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        total_free -= size
        if free > size:
            insort(open_bins, (free - size, bin_id))

    capacities = [
        min((cap for cap in costs if cap >= load), key=costs.get) for load in loads
    ]
    return bin_ids, offsets, capacities
