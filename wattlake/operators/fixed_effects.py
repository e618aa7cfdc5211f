"""Least-squares estimation of day fixed effects for a panel with any number of accounts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, size, struct, unix_date

from wattlake.operators.frames import literal_frame
from wattlake.sources.scratch import materialize

ACCOUNTS_PER_BLOCK = 2048


def fit_day_effects(
    df: DataFrame, account_cols: Sequence[str], day_col: str, value_col: str
) -> DataFrame:
    """Fit value = account effect + day effect, and return each day's `row_count` and `effect`.

    The earliest day is the baseline, with effect 0. Days not connected to it through shared
    accounts get a null effect.

    Demeaning by account removes the account effects and leaves one equation per day. Spark
    aggregates these normal equations in a single pass. The system's size depends only on the
    number of days, and it is solved exactly on the driver.
    """
    cells = materialize(
        df.groupBy(*account_cols, day_col).agg(
            F.count("*").alias("rows"), F.sum(value_col).alias("total")
        )
    )
    days = sorted(
        cells.groupBy(day_col, unix_date(day_col)).agg(F.sum("rows")).collect()
    )
    effects = (
        _solve(
            _build_normal_equations(
                cells, account_cols, day_col, [row[1] for row in days]
            )
        )
        if days
        else []
    )
    return literal_frame(
        df.sparkSession,
        [(date, count, effect) for (date, _, count), effect in zip(days, effects)],
        f"{day_col} date, row_count bigint, effect double",
    )


def _build_normal_equations(
    cells: DataFrame,
    account_cols: Sequence[str],
    day_col: str,
    epoch_days: Sequence[int],
) -> np.ndarray:
    """Build the weighted adjacency matrix of days that share accounts, plus a residual column."""
    num_days = len(epoch_days)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_days, num_days + 1))
        for batch in batches:
            for start in range(0, len(batch), ACCOUNTS_PER_BLOCK):
                block = batch["cells"].slice(start, ACCOUNTS_PER_BLOCK)
                cell_days, cell_counts, cell_totals = (
                    a.to_numpy() for a in block.flatten().flatten()
                )
                account_indices = np.repeat(
                    np.arange(len(block)), block.value_lengths().to_numpy()
                )
                cell_indices = account_indices, np.searchsorted(epoch_days, cell_days)
                counts, totals = np.zeros((2, len(block), num_days))
                counts[cell_indices], totals[cell_indices] = cell_counts, cell_totals
                weights = counts / counts.sum(axis=1, keepdims=True)
                sums[:, :num_days] += weights.T @ counts
                sums[:, num_days] += totals.sum(axis=0) - totals.sum(axis=1) @ weights
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "term": sums.flat[nonzero_indices]}
        )

    # An account has at most one cell per day. Single-day accounts don't inform the day effects.
    cell = struct(unix_date(day_col), "rows", "total")
    accounts = cells.groupBy(*account_cols).agg(collect_list(cell).alias("cells"))
    terms = (
        accounts.filter(size("cells") > 1)
        .select("cells")
        .mapInArrow(aggregate_partition, "place bigint, term double")
        .groupBy("place")
        .agg(F.sum("term").alias("term"))
        .toArrow()
    )
    equations = np.zeros((num_days, num_days + 1))
    equations.flat[terms["place"].to_numpy()] = terms["term"].to_numpy()
    return equations


def _solve(equations: np.ndarray) -> list[float | None]:
    adjacency = equations[:, :-1]
    residuals = equations[:, -1]
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    unknowns = np.flatnonzero(visited)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.zeros(len(adjacency))
    effects[unknowns] = np.linalg.solve(
        laplacian[np.ix_(unknowns, unknowns)], residuals[unknowns]
    )
    return [
        float(effect) if connected else None
        for effect, connected in zip(effects, visited)
    ]
