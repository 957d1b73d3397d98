"""Exponentially weighted moving averages (EWMAs) as window sums, for series of any length.

Weights that grow with a time index turn the recurrence into two cumulative sums: a numerator of
weighted values and a denominator of weights. These weights overflow after a few thousand bars, so
they are reset for each block of time steps. The final sums of earlier blocks are then scaled down
and added back while their weight exceeds 1e-100.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilwatch.operators.series import before, ticker_window, cumulative_window

_MAX_WEIGHT = 1e100


class EwmaSpec(NamedTuple):
    """An EWMA column ``name``, whose past weights decay by a factor of ``1 - 1/length`` per step.

    Decay does not start until time step ``ages_from``.
    """

    name: str
    length: int
    ages_from: int = 0

    @property
    def rate(self) -> float:
        """The decay rate: the log of the weight ratio between consecutive time steps."""
        return -math.log1p(-1 / self.length)

    @property
    def sums(self) -> tuple[str, str]:
        """The column names for the weighted sum and the sum of weights."""
        return f"_{self.name}_amount", f"_{self.name}_mass"


def with_ewmas(
    bars: DataFrame, value_col: str, step_col: str, specs: Sequence[EwmaSpec]
) -> DataFrame:
    """Add an EWMA of each ticker's non-null values per spec. ``step_col`` must never decrease."""
    block_size = int(math.log(_MAX_WEIGHT) / max(spec.rate for spec in specs))
    block_window = ticker_window("_block")
    weights, sums, ewma_exprs = {}, {}, []
    for spec in specs:
        offset = f"greatest({step_col}, {spec.ages_from}) - _block * {block_size}"
        weights[spec.name] = F.expr(
            f"if({value_col} is null, null, exp(({offset}) * {spec.rate}d))"
        )
        numerator, denominator = spec.sums
        sums[numerator] = F.sum(F.col(spec.name) * F.col(value_col)).over(
            cumulative_window(block_window)
        )
        sums[denominator] = F.sum(spec.name).over(cumulative_window(block_window))
        numerator, denominator = (
            _running_sum_with_carry(column, spec.rate * block_size)
            for column in spec.sums
        )
        ewma_exprs.append(f"try_divide({numerator}, {denominator}) as {spec.name}")

    sum_cols = ", ".join(sums)
    block_totals = f"if(_next is null and coalesce({sum_cols}) is not null, struct(_block, {sum_cols}), null)"
    return (
        bars.withColumn("_block", F.expr(f"{step_col} div {block_size}"))
        .withColumns(weights)
        .withColumns({**sums, "_next": F.lead("bar_date").over(block_window)})
        .withColumn(
            "_closed",
            F.collect_list(F.expr(block_totals)).over(before(ticker_window())),
        )
        .selectExpr(*bars.columns, *ewma_exprs)
    )


def _running_sum_with_carry(column: str, block_rate: float) -> str:
    """Build SQL that adds the totals of earlier blocks (``_closed``) to a block's running sum.

    The totals are rescaled to the latest block that has values.
    """
    lookback_blocks = 1 + math.ceil(math.log(_MAX_WEIGHT) / block_rate)
    base_block = f"if({column} is null, try_element_at(_closed, -1)._block, _block)"
    return f"""
        if(size(_closed) = 0, {column}, aggregate(
            slice(_closed, greatest(size(_closed) - {lookback_blocks}, 0) + 1, {lookback_blocks}),
            coalesce({column}, 0d),
            (total, old) -> total + old.{column} * exp((old._block - {base_block}) * {block_rate}d)
        ))
    """
