"""Graph-based rate smoothing using a distributed sparse linear solver."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import avg, count, expr, greatest, least, lit

from starmart.errors import ConvergenceError
from starmart.workspace import checkpoint, spill

_STATIC_COLUMNS = ("node", "events", "exposure", "neighbours")

# ``step`` is the preconditioned residual, residual / (exposure + 1), i.e. the next Jacobi update.
# These global metrics are observed while each iteration is checkpointed.
_SUM_EXPRS = (
    "sum(neighbours * (exposure + 1) * step * step) AS size",
    "sum(neighbours * (exposure + 1) * step * step_effect) AS curvature",
    "max(abs(step) * (exposure + 1) / exposure) AS error",
    "min(events / exposure) AS lowest",
    "max(events / exposure) AS highest",
)


def smooth_rates(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-8,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Shrink each node's rate toward its neighbours' mean, more strongly at lower exposure.

    ``nodes`` has one row per ``node``, with ``events`` and a positive ``exposure``. ``edges`` has
    each ``(node, neighbour)`` pair of these nodes once in each direction. Adds ``neighbours`` (the
    node degree) and the ``rate`` that solves, for all nodes simultaneously,

        rate = (events + mean of the neighbours' rates) / (exposure + 1),

    or ``events / exposure`` for an isolated node.

    Scaled by node degree, the system is symmetric positive definite, so it is solved with the
    conjugate gradient method, which converges quickly even where tiny exposures would stall Jacobi
    iteration. The Chronopoulos and Gear (1989) variant needs one pass over the edges per
    iteration. The maximum absolute ``residual / exposure`` bounds the error of every rate, so
    iteration stops once it is within ``tolerance``.
    """
    edges = spill(edges)
    degrees = edges.groupBy("node").agg(count("*").alias("neighbours"))
    initial_state = checkpoint(
        nodes.join(degrees, "node", "left")
        .fillna({"neighbours": 0})
        .selectExpr(*_STATIC_COLUMNS, "events / exposure AS rate")
    )
    state = checkpoint(
        _with_neighbour_mean(initial_state, edges, "rate").selectExpr(
            *_STATIC_COLUMNS,
            "rate",
            "ifnull((around - rate) / (exposure + 1), 0) AS step",
            "0D AS direction",
            "0D AS effect",
        )
    )
    alpha = residual_norm_sq = None
    for _ in range(max_iterations):
        observation = Observation()
        with_step_effect = _with_neighbour_mean(state, edges, "step").selectExpr(
            "*", "step - ifnull(around, 0) / (exposure + 1) AS step_effect"
        )
        state = checkpoint(
            with_step_effect.observe(observation, *map(expr, _SUM_EXPRS))
        )
        metrics = observation.get
        if (metrics.get("error") or 0.0) <= tolerance:
            # The exact solution lies within the range of the raw rates, so clamp to that range.
            min_rate, max_rate = (
                lit(metrics.get(bound)) for bound in ("lowest", "highest")
            )
            return state.select(
                *_STATIC_COLUMNS,
                greatest(least("rate", max_rate), min_rate).alias("rate"),
            )

        beta = 0.0 if residual_norm_sq is None else metrics["size"] / residual_norm_sq
        residual_norm_sq = metrics["size"]
        alpha = residual_norm_sq / (
            metrics["curvature"] - (beta * residual_norm_sq / alpha if beta else 0.0)
        )
        direction_expr = f"step + {beta}D * direction"
        effect_expr = f"step_effect + {beta}D * effect"
        state = state.selectExpr(
            *_STATIC_COLUMNS,
            f"rate + {alpha}D * ({direction_expr}) AS rate",
            f"step - {alpha}D * ({effect_expr}) AS step",
            f"{direction_expr} AS direction",
            f"{effect_expr} AS effect",
        )
    raise ConvergenceError(
        f"the rates did not settle within {max_iterations} iterations"
    )


def _with_neighbour_mean(state: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Add ``around``, the mean of ``column`` over a node's neighbours (null for isolated nodes)."""
    messages = edges.join(
        state.selectExpr("node AS neighbour", f"{column} AS sent"), "neighbour"
    )
    combined = state.unionByName(messages.drop("neighbour"), allowMissingColumns=True)
    state_aggs = [
        expr(f"max({name}) AS {name}") for name in state.columns if name != "node"
    ]
    return combined.groupBy("node").agg(*state_aggs, avg("sent").alias("around"))
