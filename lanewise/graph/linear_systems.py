"""Batch solver for independent sparse, symmetric positive definite linear systems.

Input is in coordinate (COO) format, ``system, row, column, value``, with a null ``column`` for the right-hand side.
Duplicate entries are summed. Systems that fit in a task are batched and solved locally by conjugate gradients. Larger
systems are first reduced by join-based Gaussian elimination, which removes the size limit without changing the result.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lanewise.session import get_parallelism
from lanewise.sources.workspace import Materializer, intermediates, materialize

ENTRIES_PER_TASK = 1_000_000
_TOLERANCE = 1e-14
_VARIABLE_KEYS = ["system", "row"]


def solve(entries: DataFrame, entries_per_task: int = ENTRIES_PER_TASK) -> DataFrame:
    """Return ``system, row, solution`` per variable. ``system`` is a string; ``row`` and ``column`` are integers."""
    with intermediates(entries.sparkSession, "elimination") as keep:
        return materialize(_solve(entries, entries_per_task, keep), "solutions")


def _solve(entries: DataFrame, entries_per_task: int, keep: Materializer) -> DataFrame:
    pivot_batches = []
    for seed in itertools.count():
        entries = keep(entries)
        system_sizes = entries.groupBy("system").count()
        max_entries, total_entries = system_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
        if (max_entries or 0) <= entries_per_task:
            break
        oversized = entries.join(
            system_sizes.filter(col("count") > entries_per_task), "system", "left_semi"
        )
        pivot_batches.append(keep(_select_pivot_rows(oversized, seed)))
        entries = _eliminate_pivots(entries, pivot_batches[-1])

    n_tasks = max(
        math.ceil((total_entries or 0) / entries_per_task),
        get_parallelism(entries.sparkSession),
    )
    task_id = pmod(xxhash64("system"), lit(n_tasks))
    grouped_entries = entries.withColumn("task", task_id).groupBy("task")
    solved = grouped_entries.applyInArrow(
        _solve_locally, "system string, row long, solution double"
    )
    for pivots in reversed(pivot_batches):
        solved = keep(solved)
        terms = pivots.join(
            solved.withColumnRenamed("row", "column"), ["system", "column"], "left"
        )
        term = when(col("column").isNull(), col("ratio")).otherwise(
            -col("ratio") * col("solution")
        )
        solved = solved.unionByName(
            terms.groupBy(_VARIABLE_KEYS).agg(zeroifnull(F.sum(term)).alias("solution"))
        )
    return solved


def _select_pivot_rows(entries: DataFrame, seed: int) -> DataFrame:
    """Select the rows of variables with locally minimum degree, normalized by their diagonal entry.

    The pivots form an independent set, so they can be eliminated in parallel, and their low degree limits fill-in.
    """
    variables = entries.groupBy(_VARIABLE_KEYS).agg(
        struct(count("column"), xxhash64("row", lit(seed)), "row").alias("rank"),
        F.sum(when(col("row") == col("column"), col("value"))).alias("diagonal"),
    )
    ranks = variables.select("system", col("row").alias("column"), "rank")
    local_min_ranks = (
        entries.join(ranks, ["system", "column"])
        .groupBy(_VARIABLE_KEYS)
        .agg(F.min("rank").alias("rank"))
    )
    pivots = variables.join(local_min_ranks, [*_VARIABLE_KEYS, "rank"])
    ratio = (col("value") / col("diagonal")).alias("ratio")
    return entries.join(pivots, _VARIABLE_KEYS).select(*_VARIABLE_KEYS, "column", ratio)


def _eliminate_pivots(entries: DataFrame, pivots: DataFrame) -> DataFrame:
    """Eliminate the pivot variables by substituting their rows into the remaining equations."""
    remaining = entries.join(pivots, _VARIABLE_KEYS, "left_anti")
    substitutions = pivots.select(
        "system", col("row").alias("column"), col("column").alias("becomes"), "ratio"
    )
    expanded = remaining.join(substitutions, ["system", "column"], "left")
    is_substituted = col("ratio").isNotNull()
    return (
        expanded.filter(~(is_substituted & col("becomes").eqNullSafe(col("column"))))
        .groupBy(
            *_VARIABLE_KEYS,
            when(is_substituted, col("becomes"))
            .otherwise(col("column"))
            .alias("column"),
        )
        .agg(F.sum(col("value") * coalesce(-col("ratio"), lit(1.0))).alias("value"))
    )


def _solve_locally(entries: pa.Table) -> pa.Table:
    """Assign zero-based indices to the variables of one task's systems and solve them."""
    systems = entries["system"].combine_chunks().dictionary_encode()
    values = entries["value"].to_numpy()
    in_matrix = entries["column"].is_valid().to_numpy()
    system_codes = systems.indices.to_numpy().astype(np.int64)
    ids = np.concatenate(
        [entries["row"].to_numpy(), entries["column"].drop_null().to_numpy()]
    )
    unique_ids, id_codes = np.unique(ids, return_inverse=True)
    variables, inverse = np.unique(
        np.concatenate([system_codes, system_codes[in_matrix]]) * len(unique_ids)
        + id_codes,
        return_inverse=True,
    )
    (system_idx, id_idx), (rows, cols) = np.divmod(
        variables, len(unique_ids)
    ), np.split(inverse, [len(values)])

    rhs = np.bincount(rows[~in_matrix], values[~in_matrix], len(variables)).astype(
        float
    )
    solution = _conjugate_gradients(
        system_idx, rows[in_matrix], cols, values[in_matrix], rhs
    )
    return pa.table(
        {
            "system": systems.dictionary.take(system_idx),
            "row": unique_ids[id_idx],
            "solution": solution,
        }
    )


def _conjugate_gradients(
    system_idx: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    values: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a batch of sparse systems with per-system step sizes. ``system_idx`` maps each variable to its system."""
    n_systems = system_idx.max() + 1
    solution = np.zeros(len(system_idx))
    unsolved = np.arange(len(system_idx))
    residual, direction = rhs.copy(), rhs.copy()
    error = np.bincount(system_idx, residual * residual, n_systems)
    threshold = error * _TOLERANCE**2
    min_error, stalled_iterations = error, 0
    while (active := ~(error <= threshold)).any():
        # In exact arithmetic, a system with n variables converges within n iterations.
        stalled_iterations = 0 if (error < min_error).any() else stalled_iterations + 1
        if stalled_iterations > 2 * len(solution) + 1:
            raise ArithmeticError(
                "the equations do not converge; they may have no solution"
            )
        min_error = np.fmin(min_error, error)
        # Most systems converge in a few iterations. Drop them to avoid redundant work while slower ones finish.
        if (mask := active[system_idx]).mean() < 0.5:
            new_index = np.cumsum(mask) - 1
            entry_mask = mask[rows]
            rows = new_index[rows[entry_mask]]
            cols = new_index[cols[entry_mask]]
            values = values[entry_mask]
            unsolved = unsolved[mask]
            system_idx = system_idx[mask]
            residual = residual[mask]
            direction = direction[mask]
        matvec = np.bincount(rows, values * direction[cols], len(system_idx))
        curvature = np.bincount(system_idx, direction * matvec, n_systems)
        step_size = np.divide(error, curvature, out=np.zeros(n_systems), where=active)[
            system_idx
        ]
        solution[unsolved] += step_size * direction
        residual -= step_size * matvec
        error, prev_error = (
            np.bincount(system_idx, residual * residual, n_systems),
            error,
        )
        direction = (
            residual
            + np.divide(error, prev_error, out=np.zeros(n_systems), where=active)[
                system_idx
            ]
            * direction
        )
    return solution
