"""Multiple imputation by chained equations (MICE) for mixed numeric and nominal columns (van Buuren, 2007).

Missing values are initialised by sampling from their column's observed values. Each sweep visits the incomplete
columns in order and resamples their missing values conditional on the current values of all other columns. Numeric
columns use linear regression on normal scores, and categorical columns use multinomial logistic regression, which
reduces to binary logistic regression for two categories.

The regressions of a sweep are fitted on the previous sweep's state. They share the same passes over the data and are
warm-started from their previous weights. Only weights and gradients leave the executors. Sampling is deterministic
given the row key, so a fitted chain can be replayed on any rows, and a retried task produces the same values.

Categories that are too rare to model separately are pooled into one class per column and sampled by frequency within
it. Every observed category can therefore be imputed, while the model size stays bounded.
"""

from __future__ import annotations

import warnings
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, xxhash64

from cohortspark.features.cohort import STUDENT_YEAR
from cohortspark.ml.chained_equations import (
    ASCENDING,
    MIN_SWEEPS,
    REDRAWS,
    SWEEP_LIMIT,
    TOLERANCE,
    learn_margins,
)
from cohortspark.ml.convergence import NotConverged
from cohortspark.ml.datasets import SEED, repartition_deterministically, cells
from cohortspark.ml.descent import LbfgsOptimiser, minimise
from cohortspark.operators.arrays import (
    cross_products,
    uniform_by_key,
    register_pickle_by_value,
    slice_batches,
    sum_over_partitions,
    to_lists,
    to_matrix,
)
from cohortspark.operators.blocks import pack_blocks, unpack_blocks
from cohortspark.operators.staging import collect_summary, run_concurrently

register_pickle_by_value(__name__)

# Minimum row count and share of its column that a category needs to get its own class.
MIN_CLASS_ROWS = 10
MIN_CLASS_SHARE = 0.002

# A regression has converged when another step would reduce its per-row loss by less than this.
FIT_TOLERANCE = 1e-3

# Stored rows are clustered into buckets of this many classes of the highest-cardinality column.
CLASSES_TOGETHER = 12


@dataclass(frozen=True)
class NumericColumn:
    """A numeric column. `margin` has four rows: selected observed values and their min, mean and max normal scores."""

    name: str
    margin: np.ndarray

    # L2 penalty: shrinks the weights towards 0 with the strength of this many pseudo-observations.
    shrinkage = 10.0
    curvatures = np.ones(1)
    intercepts = np.zeros(1)

    def encode(self, values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)

    def decode(self, encoded: np.ndarray) -> pa.Array:
        return pa.array(encoded)

    def entry(self, encoded: np.ndarray) -> tuple[int, np.ndarray]:
        """Return each cell's design matrix entry as (term index within this column, value)."""
        return 0, np.interp(encoded, self.margin[0], self.margin[2])

    def terms(self, encoded: np.ndarray) -> np.ndarray:
        return self.entry(encoded)[1][:, None]

    def loss(
        self,
        outputs: np.ndarray,
        term_indices: np.ndarray,
        values: np.ndarray,
        observed: np.ndarray,
    ) -> float:
        """Return the loss on `observed` rows, given each cell's `entry`, and overwrite `outputs` with its gradient."""
        outputs[:, 0] = residuals = (outputs[:, 0] - values) * observed
        return residuals @ residuals / 2

    def likeliest(self, outputs: np.ndarray) -> np.ndarray:
        observed_values, min_scores, _, max_scores = self.margin
        return np.interp(
            outputs[:, 0],
            np.c_[min_scores, max_scores].ravel(),
            observed_values.repeat(2),
        )

    def draw(
        self, outputs: np.ndarray, mean_loss: float, u: np.ndarray, v: np.ndarray
    ) -> np.ndarray:
        return self.likeliest(
            outputs
            + (np.sqrt(-4 * mean_loss * np.log(u)) * np.cos(2 * np.pi * v))[:, None]
        )


@dataclass(frozen=True)
class CategoricalColumn:
    """A categorical column, encoded as indices into `values`: all observed categories, most frequent first."""

    name: str
    values: list[str]
    counts: np.ndarray

    # L2 penalty: corresponds to a zero-mean prior on the weights with standard deviation 0.5.
    shrinkage = 4.0

    @cached_property
    def last_class(self) -> int:
        """The index of the last class, which pools all values from this index onwards."""
        n_common = np.count_nonzero(
            self.counts >= max(MIN_CLASS_ROWS, MIN_CLASS_SHARE * self.counts.sum())
        )
        return min(n_common, len(self.values) - 1)

    @cached_property
    def curvatures(self) -> np.ndarray:
        """The relative frequency of each class, which also serves as the curvature of the loss in its logit."""
        return (
            np.add.reduceat(self.counts, np.arange(self.last_class + 1))
            / self.counts.sum()
        )

    @property
    def intercepts(self) -> np.ndarray:
        return np.log(self.curvatures)

    def encode(self, values: pa.Array) -> np.ndarray:
        """Encode values as category indices, mapping unseen values to the last class and nulls to NaN."""
        indices = pc.index_in(values, pa.array(self.values, values.type)).fill_null(
            self.last_class
        )
        return np.where(values.is_null(), np.nan, indices)

    def decode(self, encoded: np.ndarray) -> pa.Array:
        return pa.array(self.values, pa.string()).take(encoded.astype(int))

    def entry(self, encoded: np.ndarray) -> tuple[np.ndarray, int]:
        return np.minimum(encoded, self.last_class), 1

    def terms(self, encoded: np.ndarray) -> np.ndarray:
        return self.entry(encoded)[0][:, None] == np.arange(self.last_class + 1)

    def _log_chances(self, outputs: np.ndarray) -> np.ndarray:
        outputs = outputs - outputs.max(axis=1, keepdims=True)
        return outputs - np.log(np.exp(outputs).sum(axis=1, keepdims=True))

    def loss(
        self,
        outputs: np.ndarray,
        term_indices: np.ndarray,
        values: np.ndarray,
        observed: np.ndarray,
    ) -> float:
        outputs -= outputs.max(axis=1, keepdims=True)
        target_indices = np.arange(len(outputs)), term_indices
        target_logits = outputs[target_indices]
        exp_sums = np.exp(outputs, out=outputs).sum(axis=1)
        outputs *= (observed / exp_sums)[:, None]
        outputs[target_indices] -= observed
        return (np.log(exp_sums) - target_logits) @ observed

    def likeliest(self, outputs: np.ndarray) -> np.ndarray:
        top_value_weights = self.counts[: self.last_class + 1] / self.curvatures
        return (outputs + np.log(top_value_weights)).argmax(axis=1)

    def draw(
        self, outputs: np.ndarray, mean_loss: float, u: np.ndarray, v: np.ndarray
    ) -> np.ndarray:
        classes = (
            np.exp(self._log_chances(outputs)).cumsum(axis=1)[:, :-1] < u[:, None]
        ).sum(axis=1)
        pooled_cumsum = self.counts[self.last_class :].cumsum()
        return classes + (classes == self.last_class) * pooled_cumsum.searchsorted(
            v * pooled_cumsum[-1]
        )


@dataclass(frozen=True)
class Equation:
    """The regression model for one column. `weights` has shape (terms across all columns, outputs)."""

    weights: np.ndarray
    mean_loss: float


@dataclass
class MixedChain:
    """The `columns` with observed values and, per sweep, the equations of the incomplete ones by column index."""

    columns: list[NumericColumn | CategoricalColumn]
    seed: int
    sweeps: list[dict[int, Equation]] = field(default_factory=list)

    @cached_property
    def spans(self) -> list[slice]:
        """The slice of design matrix terms belonging to each column. Term 0 is the intercept."""
        return [
            slice(*bounds)
            for bounds in pairwise(
                np.cumsum([1, *(len(col.curvatures) for col in self.columns)])
            )
        ]

    def entries(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse design matrix as (term indices, values), with entries for the intercept and each cell."""
        shape = len(encoded), 1 + len(self.columns)
        indices = np.zeros(shape, int, order="F")
        values = np.ones(shape, order="F")
        for i, (column, col_values) in enumerate(zip(self.columns, encoded.T), start=1):
            indices[:, i], values[:, i] = column.entry(col_values)
        return indices + [0, *(span.start for span in self.spans)], values

    def design(self, encoded: np.ndarray) -> np.ndarray:
        design = np.zeros((len(encoded), self.spans[-1].stop))
        np.put_along_axis(design, *self.entries(encoded), axis=1)
        return design

    def margin_only(self, col_idx: int) -> Equation:
        """Return the intercept-only equation, which samples from the column's observed marginal distribution."""
        weights = np.zeros((self.spans[-1].stop, len(self.columns[col_idx].curvatures)))
        weights[0] = self.columns[col_idx].intercepts
        return Equation(weights, 0.5)

    def redraw(
        self, keys: np.ndarray, encoded: np.ndarray, missing: np.ndarray, sweep_no: int
    ) -> None:
        """Resample the missing values of `encoded` in place for one sweep. Sweep 0 initialises them."""
        incomplete = np.flatnonzero(missing.any(axis=0)).tolist()
        equations = {i: self.margin_only(i) for i in incomplete} | (
            self.sweeps[sweep_no - 1] if sweep_no else {}
        )
        design = self.design(np.nan_to_num(encoded))
        missing_rows = [np.flatnonzero(mask) for mask in missing.T]
        for redraw_no, col_idx in product(
            range(REDRAWS if sweep_no else 1), incomplete
        ):
            row_idx = missing_rows[col_idx]
            column = self.columns[col_idx]
            equation = equations[col_idx]
            stream = 2 * (
                (sweep_no * REDRAWS + redraw_no) * len(self.columns) + col_idx
            )
            u = uniform_by_key(keys[row_idx], stream)
            v = uniform_by_key(keys[row_idx], stream + 1)
            encoded[row_idx, col_idx] = column.draw(
                design[row_idx] @ equation.weights, equation.mean_loss, u, v
            )
            design[row_idx, self.spans[col_idx]] = column.terms(
                encoded[row_idx, col_idx]
            )

    def replay(
        self, keys: pa.Array, values: Sequence[pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all sweeps fitted so far and return the encoded, imputed values and the missing-value mask."""
        encoded = np.column_stack(
            [column.encode(array) for column, array in zip(self.columns, values)]
        ).astype(float)
        missing = np.isnan(encoded)
        for sweep_no in range(len(self.sweeps) + 1):
            self.redraw(keys.to_numpy().view(np.uint64), encoded, missing, sweep_no)
        return encoded, missing

    def fills(
        self, keys: pa.Array, values: Sequence[pa.Array], likeliest: bool
    ) -> pa.StructArray:
        encoded, missing = self.replay(keys, values)
        if likeliest and self.sweeps:
            design = self.design(encoded)
            for col_idx, equation in self.sweeps[-1].items():
                encoded[:, col_idx] = self.columns[col_idx].likeliest(
                    design @ equation.weights
                )
        names = [column.name for column in self.columns]
        ascending_cols = [names.index(name) for name in ASCENDING if name in names]
        to_sort = np.ix_(missing[:, ascending_cols].all(axis=1), ascending_cols)
        encoded[to_sort] = np.sort(encoded[to_sort], axis=1)
        return pa.StructArray.from_arrays(
            [col.decode(array) for col, array in zip(self.columns, encoded.T)], names
        )


def _build_state_batch(
    keys: pa.Array, encoded: np.ndarray, missing: np.ndarray
) -> pa.RecordBatch:
    list_arrays = [
        to_lists(matrix.ravel(), encoded.shape[1]) for matrix in (encoded, missing)
    ]
    return pa.record_batch([keys, *list_arrays], ["key", "cells", "missing"])


def _cluster_rows_by_class(
    chain: MixedChain, state_batches: Sequence[pa.RecordBatch]
) -> pa.RecordBatch:
    """Sort rows so that any slice contains few classes of the two highest-cardinality columns."""
    state = pa.concat_batches(state_batches)
    by_cardinality = sorted(
        zip(chain.columns, to_matrix(state["cells"]).T),
        key=lambda pair: -len(pair[0].curvatures),
    )
    classes = [
        col.entry(values)[0]
        for col, values in by_cardinality[:2]
        if isinstance(col, CategoricalColumn)
    ]
    return (
        state.take(np.lexsort((classes[-1], classes[0] // CLASSES_TOGETHER)))
        if classes
        else state
    )


def _initialise_block(chain: MixedChain, block: pa.RecordBatch) -> pa.RecordBatch:
    state_batches = [
        _build_state_batch(batch["key"], *chain.replay(batch["key"], batch.columns[1:]))
        for batch in slice_batches([block])
    ]
    return _cluster_rows_by_class(chain, state_batches)


def _sweep_block(chain: MixedChain, block: pa.RecordBatch) -> pa.RecordBatch:
    state_batches = []
    for state in slice_batches([block]):
        encoded = to_matrix(state["cells"]).copy()
        missing = to_matrix(state["missing"])
        chain.redraw(
            state["key"].to_numpy().view(np.uint64), encoded, missing, len(chain.sweeps)
        )
        state_batches.append(_build_state_batch(state["key"], encoded, missing))
    return _cluster_rows_by_class(chain, state_batches)


def _compute_cross_products(
    chain: MixedChain, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    gram = np.zeros((chain.spans[-1].stop,) * 2)
    for state in slice_batches(unpack_blocks(batches)):
        gram += cross_products(*chain.entries(to_matrix(state["cells"])), len(gram))(
            np.ones(len(state))
        )
    return gram


def _compute_gradients(
    chain: MixedChain,
    trials: Mapping[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Return each column's loss on its observed values at the trial weights, followed by the flattened gradients."""
    weights = np.hstack(list(trials.values()))
    offsets = np.cumsum([trial.shape[1] for trial in trials.values()])
    losses = np.zeros(len(trials))
    grads = np.zeros_like(weights)
    for state in slice_batches(unpack_blocks(batches)):
        indices, values = (
            matrix.T for matrix in chain.entries(to_matrix(state["cells"]))
        )
        observed = 1.0 - to_matrix(state["missing"]).T.copy()
        # Skip terms that are absent from this batch, since they contribute nothing to either matrix product.
        is_active = np.bincount(indices.ravel(), minlength=len(weights)) > 0
        design = np.zeros((is_active.sum(), len(state)))
        design.ravel()[
            ((is_active.cumsum() - 1) * len(state))[indices] + np.arange(len(state))
        ] = values
        # Most columns have few outputs, so summing across outputs is only fast in column-major layout.
        residuals = (weights[is_active].T @ design).T
        for i, (col_idx, outputs) in enumerate(
            zip(trials, np.hsplit(residuals, offsets[:-1]))
        ):
            term_indices = indices[col_idx + 1] - chain.spans[col_idx].start
            losses[i] += chain.columns[col_idx].loss(
                outputs, term_indices, values[col_idx + 1], observed[col_idx]
            )
        grads[is_active] += design @ residuals
    return np.r_[losses, grads.ravel()]


def _build_preconditioner(
    column: NumericColumn | CategoricalColumn, target_span: slice, gram: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a Newton solver that assumes all rows share the same class probabilities. Steps are 0 in `target_span`."""
    predictor_idx = np.delete(np.arange(len(gram)), target_span)
    eigvals, eigvecs = np.linalg.eigh(gram[np.ix_(predictor_idx, predictor_idx)])
    hessian_eigvals = np.outer(eigvals.clip(0), column.curvatures) + column.shrinkage

    def solve(grad: np.ndarray) -> np.ndarray:
        step = np.zeros_like(grad)
        step[predictor_idx] = eigvecs @ (
            eigvecs.T @ grad[predictor_idx] / hessian_eigvals
        )
        return step

    return solve


def _fit_sweep(
    chain: MixedChain,
    state_df: DataFrame,
    preconditioners: Mapping[int, Callable],
    n_observed: Mapping[int, int],
) -> dict[int, Equation]:
    """Fit the equations of the columns in `n_observed` on `state_df` by penalised maximum likelihood."""
    baselines = {i: chain.margin_only(i) for i in n_observed}
    bare_chain = MixedChain(chain.columns, chain.seed)

    def evaluate(trials: dict[int, np.ndarray]) -> Iterator[tuple[float, np.ndarray]]:
        losses, grads = np.split(
            sum_over_partitions(
                state_df, partial(_compute_gradients, bare_chain, trials)
            ),
            [len(trials)],
        )
        offsets = np.cumsum([weights.shape[1] for weights in trials.values()])[:-1]
        for col_idx, loss, grad in zip(
            trials, losses, np.hsplit(grads.reshape(chain.spans[-1].stop, -1), offsets)
        ):
            delta = trials[col_idx] - baselines[col_idx].weights
            shrinkage = chain.columns[col_idx].shrinkage
            yield loss + shrinkage * np.vdot(delta, delta) / 2, grad + shrinkage * delta

    optimisers = {
        col_idx: LbfgsOptimiser(
            initial.weights,
            preconditioners[col_idx],
            FIT_TOLERANCE * n_observed[col_idx],
        )
        for col_idx, initial in (
            chain.sweeps[-1] if chain.sweeps else baselines
        ).items()
    }
    minimise(optimisers, evaluate)
    return {
        col_idx: Equation(opt.best, opt.lowest / n_observed[col_idx])
        for col_idx, opt in optimisers.items()
    }


def _learn_columns(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> list[NumericColumn | CategoricalColumn]:
    def learn_numeric() -> list[NumericColumn]:
        margins = (
            learn_margins(df.withColumn("chain", lit("all")), "chain", numeric)["all"]
            if numeric
            else {}
        )
        return [
            NumericColumn(name, np.array(margins[name]).T)
            for name in numeric
            if margins[name]
        ]

    def learn_categorical() -> list[CategoricalColumn]:
        counts_df = (
            cells(df, [], categorical).dropna().groupBy("predictor", "value").count()
        )
        counts = defaultdict(dict)
        for name, value, count in sorted(
            collect_summary(counts_df), key=lambda row: (-row["count"], row.value)
        ):
            counts[name][value] = count
        names = [name for name in categorical if name in counts]
        return [
            CategoricalColumn(
                name, list(counts[name]), np.array(list(counts[name].values()))
            )
            for name in names
        ]

    return sum(
        run_concurrently(
            df.sparkSession, learn_numeric, learn_categorical if categorical else list
        ),
        [],
    )


def _task_input_columns(chain: MixedChain) -> list[Column]:
    key = xxhash64(lit(chain.seed), *STUDENT_YEAR).alias("key")
    return [key, *(F.col(column.name) for column in chain.columns)]


def fit_mixed_chain(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], seed: int = SEED
) -> MixedChain:
    """Fit an imputation chain on all of `df`, which should be materialised. Categories are compared byte for byte.

    Runs at least `MIN_SWEEPS` sweeps, then continues until the mean score and class proportions of every column's
    imputed values change by no more than sampling noise.
    """
    chain = MixedChain(_learn_columns(df, numeric, categorical), seed)
    n_rows, *counts = df.agg(
        F.count("*"), *(F.count(column.name) for column in chain.columns)
    ).first()
    if not (
        n_observed := {
            col_idx: count for col_idx, count in enumerate(counts) if count < n_rows
        }
    ):
        return chain

    def has_converged(delta: np.ndarray) -> bool:
        return all(
            np.abs(delta[chain.spans[col_idx]]).max() / (n_rows - count)
            <= TOLERANCE + 4 * np.sqrt(2 / (n_rows - count) + 2 / count)
            for col_idx, count in n_observed.items()
        )

    state_df = repartition_deterministically(df).select(_task_input_columns(chain))
    update_block = _initialise_block
    prev_totals = 0
    for sweep_no in range(1, SWEEP_LIMIT + 1):
        state_df = pack_blocks(state_df, partial(update_block, chain))
        gram = sum_over_partitions(
            state_df, partial(_compute_cross_products, MixedChain(chain.columns, seed))
        )
        gram = gram.reshape(chain.spans[-1].stop, -1)
        # The Gram matrix barely changes once the random initial values are replaced, so later sweeps reuse these.
        if sweep_no <= 2:
            preconditioners = {
                col_idx: _build_preconditioner(
                    chain.columns[col_idx], chain.spans[col_idx], gram * count / n_rows
                )
                for col_idx, count in n_observed.items()
            }
        chain.sweeps.append(_fit_sweep(chain, state_df, preconditioners, n_observed))
        if sweep_no >= MIN_SWEEPS and has_converged(gram[0] - prev_totals):
            return chain
        update_block, prev_totals = _sweep_block, gram[0]
    warnings.warn(
        f"The imputation was still moving after {SWEEP_LIMIT} sweeps",
        NotConverged,
        stacklevel=2,
    )
    return chain


def fills(chain: MixedChain, likeliest: bool = False) -> dict[str, Column]:
    """Return `withColumns` expressions that impute each of the chain's columns without a shuffle.

    Observed values are never changed. With `likeliest`, the final step uses the most likely value instead of sampling.
    The chain can be applied to new data; a column that was complete in training is sampled from its observed values.
    """

    def impute(keys: pa.Array, *values: pa.Array) -> pa.Array:
        batches = slice_batches(
            [
                pa.record_batch(
                    [keys, *values], ["key", *(column.name for column in chain.columns)]
                )
            ]
        )
        return pa.concat_arrays(
            [
                chain.fills(batch["key"], batch.columns[1:], likeliest)
                for batch in batches
            ]
        )

    if not chain.columns:
        return {}
    ddl_fields = [
        f"{col.name} {'double' if isinstance(col, NumericColumn) else 'string'}"
        for col in chain.columns
    ]
    imputed = arrow_udf(impute, ", ".join(ddl_fields))(*_task_input_columns(chain))
    return {
        column.name: coalesce(column.name, imputed[column.name])
        for column in chain.columns
    }
