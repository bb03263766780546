"""Fit the additive model to every series in parallel.

Spark aggregates each series' daily sales into one row, and tasks fit those rows in batches. A row holds at most one
entry per calendar day, so the job scales with the number of series and is not affected by key skew.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from tillcast.functions.values import all_not_null
from tillcast.operators.solver import Priors, find_posterior_modes
from tillcast.schemas import FIT_RESULT, SERIES_KEY
from tillcast.session import prefer_small_batches
from tillcast.settings import (
    DEFAULT_SETTINGS,
    MIN_HISTORY,
    ModelSettings,
    with_max_seasonal_orders,
)

EXAMPLE_ROWS = 5
SERIES_PER_BATCH = 128

_CANDIDATE_FIT_SCHEMA = StructType(
    [StructField("candidate", IntegerType()), *FIT_RESULT]
)


def histories(
    days: DataFrame,
    history_rows: Column | None = None,
    regressors: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate daily sales to one row per series, with dates, sales and ``regressors`` in an unordered ``history`` array.

    ``history_rows`` is the aggregate used for the minimum history check. It defaults to the number of days.
    """
    regressor_columns = (
        regressor.cast("double").alias(f"regressor_{index}")
        for index, regressor in enumerate(regressors)
    )
    return days.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct("date", "sales", *regressor_columns)).alias("history"),
        (F.count("*") if history_rows is None else history_rows).alias("history_rows"),
        F.max("date").alias("last_sales_date"),
    )


def fit(
    series: DataFrame, *candidates: ModelSettings, keep_history: bool = False
) -> DataFrame:
    """Fit each row's ``history`` with each of the ``candidates``, returning one model per input row and candidate.

    Other input columns pass through, and ``beta`` uses the layout from ``with_max_seasonal_orders``. A series that
    cannot be fitted gets an ``error`` and null parameters without affecting other series. With ``keep_history``, the
    output also includes the history and the model's ``fitted`` value for each entry.
    """
    candidates = candidates or (DEFAULT_SETTINGS,)
    layout = with_max_seasonal_orders(candidates)
    passthrough_columns = [
        name for name in series.columns if keep_history or name != "history"
    ]
    result_fields = [
        field
        for field in _CANDIDATE_FIT_SCHEMA
        if keep_history or field.name != "fitted"
    ]
    result_schema = to_arrow_schema(StructType(result_fields))

    # A batch's matrices dominate worker memory. A separate function scope frees them before the next ones are built.
    def fit_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        problems = _build_problems(batch["history"], layout)
        for index, settings in enumerate(candidates):
            models = [
                {"candidate": index, **model}
                for model in _solve_with_error_isolation(problems, layout, settings)
            ]
            result_columns = pa.RecordBatch.from_pylist(models, result_schema).columns
            yield pa.record_batch(
                [*batch.select(passthrough_columns).columns, *result_columns],
                [*passthrough_columns, *result_schema.names],
            )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SERIES_PER_BATCH):
                yield from fit_batch(batch.slice(start, SERIES_PER_BATCH))

    # Each row holds a full history, so Spark's default batch of thousands of rows would exhaust Python worker memory.
    prefer_small_batches(series.sparkSession)
    return series.mapInArrow(
        fit_partition,
        StructType(
            [*(series.schema[name] for name in passthrough_columns), *result_fields]
        ),
    )


def train(
    series: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    min_rows: int = MIN_HISTORY,
    keep_history: bool = False,
) -> DataFrame:
    """Return one model per row of ``histories``, with a ``status`` and, unless it is ``fitted``, a ``reason``.

    Series with fewer than ``min_rows`` rows are marked ``short`` and skip the solver. The rest are marked ``fitted``,
    ``failed`` or ``unconverged``. Unconverged models keep the best parameters found.
    """
    is_short = F.col("history_rows") < min_rows
    models = fit(
        series.withColumn("history", F.when(~is_short, F.col("history"))),
        settings,
        keep_history=keep_history,
    )
    short_outcome = F.array(
        F.lit("short"),
        F.format_string(f"has %d of {min_rows} rows needed", "history_rows"),
    )
    outcome = F.when(is_short, short_outcome).otherwise(_fit_status_and_reason())
    return models.withColumns({"status": outcome[0], "reason": outcome[1]}).drop(
        "candidate", "error", "converged"
    )


def unsound_fits(fits: DataFrame) -> DataFrame:
    """Return the series key, cutoff, candidate, ``status`` and ``reason`` of each failed or unconverged ``fit`` row."""
    cutoff = F.col("cutoff") if "cutoff" in fits.columns else F.lit(None).cast("date")
    outcomes = fits.withColumns(
        {
            "cutoff": cutoff,
            "status": _fit_status_and_reason()[0],
            "reason": _fit_status_and_reason()[1],
        }
    )
    return outcomes.where(F.col("status") != "fitted").select(
        *SERIES_KEY, "cutoff", "candidate", "status", "reason"
    )


def _fit_status_and_reason() -> Column:
    return (
        F.when(all_not_null("error"), F.array(F.lit("failed"), "error"))
        .when(
            ~F.col("converged"), F.lit(["unconverged", "reached the iteration limit"])
        )
        .otherwise(F.lit(["fitted", None]))
    )


def first_eligible(series: DataFrame, min_rows: int = MIN_HISTORY) -> Row | None:
    """Return the key of the first eligible ``summarize_series_history`` row, ordered by store then item, or None."""
    return (
        series.where(is_eligible(min_rows))
        .select(*SERIES_KEY)
        .orderBy(*SERIES_KEY)
        .first()
    )


def is_eligible(min_rows: int = MIN_HISTORY) -> Column:
    """Check whether a ``summarize_series_history`` row is trainable: enough records, on at least two dates."""
    return (F.col("history_rows") >= min_rows) & (
        F.col("last_sales_date") > F.col("first_sales_date")
    )


class _FitProblem(NamedTuple):
    """Solver input for one series: the matrix ``[X, y]``, its Gram matrix, and the model fields known before fitting."""

    columns: np.ndarray
    products: np.ndarray
    model: dict


def _build_problems(
    history_batch: pa.ListArray, layout: ModelSettings
) -> list[_FitProblem | None]:
    """A problem for each history, or None for one with fewer than two dates."""
    dates, *value_fields = history_batch.flatten().flatten()
    days = dates.cast(pa.int32()).to_numpy()
    values = np.column_stack([field.to_numpy().astype(float) for field in value_fields])
    unique_days, day_index = np.unique(days, return_inverse=True)
    fourier_terms = _fourier_terms(unique_days, layout)
    end_offsets = np.cumsum(history_batch.value_lengths().fill_null(0).to_numpy())
    return [
        (
            _build_problem(
                days[start:end],
                values[start:end],
                fourier_terms[day_index[start:end]],
                layout,
            )
            if end - start > 1
            else None
        )
        for start, end in pairwise([0, *end_offsets])
    ]


def _fourier_terms(days: np.ndarray, layout: ModelSettings) -> np.ndarray:
    angles = np.hstack(
        [
            2
            * np.pi
            * np.outer(days / season.period % 1, np.arange(1, season.order + 1))
            for season in layout.seasons
        ]
    )
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(days), layout.seasonal_terms
    )


def _build_problem(
    days: np.ndarray,
    values: np.ndarray,
    fourier_terms: np.ndarray,
    layout: ModelSettings,
) -> _FitProblem:
    """Scale a series and build its matrix: intercept, slope, Fourier terms, regressors, changepoint terms and sales."""
    sales, regressors = values[:, 0], values[:, 1:]
    date_order = np.argsort(days)
    first_day, last_day = days[date_order[[0, -1]]]
    t = (days - first_day) / (last_day - first_day)
    y_scale = np.abs(sales).max() or 1.0

    max_index = max(int(len(days) * layout.changepoint_range) - 1, 0)
    changepoint_indices = np.rint(
        np.linspace(0, max_index, min(layout.changepoints, max_index) + 1)[1:]
    ).astype(int)
    # Short series have fewer changepoints. Padding with t = 1, the end of the history, produces all-zero columns.
    changepoints = np.ones(layout.changepoints)
    changepoints[: len(changepoint_indices)] = t[date_order[changepoint_indices]]
    changepoint_terms = np.maximum(t[:, None] - changepoints, 0)

    matrix = np.column_stack(
        [
            np.ones(len(t)),
            t,
            fourier_terms,
            regressors,
            changepoint_terms,
            sales / y_scale,
        ]
    )
    model = {
        "n_obs": len(days),
        "first_date": int(first_day),
        "last_date": int(last_day),
        "y_scale": y_scale,
        "changepoints_t": changepoints[: len(changepoint_indices)],
        "input_example": [
            {"ds": int(days[index]), "y": int(sales[index])}
            for index in date_order[:EXAMPLE_ROWS]
        ],
    }
    return _FitProblem(matrix, matrix.T @ matrix, model)


def _solve_with_error_isolation(
    problems: list[_FitProblem | None], layout: ModelSettings, settings: ModelSettings
) -> list[dict]:
    """Return a model or an error per series. If the batch fails, retry each series separately to isolate the failure."""
    try:
        models = _solve_batch(
            [problem for problem in problems if problem], layout, settings
        )
        return [
            next(models) if problem else {"error": "fewer than two dates"}
            for problem in problems
        ]
    except (np.linalg.LinAlgError, FloatingPointError) as error:
        if len(problems) == 1:
            return [{"error": str(error)}]
        return [
            _solve_with_error_isolation([problem], layout, settings)[0]
            for problem in problems
        ]


def _solve_batch(
    problems: list[_FitProblem], layout: ModelSettings, settings: ModelSettings
) -> Iterator[dict]:
    # Exclude the layout's harmonics above the candidate's Fourier orders from the fit. Their weights stay 0.
    column_mask = np.ones(len(problems[0].products), dtype=bool)
    seasons_end = 2 + layout.seasonal_terms
    regressors_end = len(column_mask) - layout.changepoints - 1
    column_mask[2:seasons_end] = np.concatenate(
        [
            np.arange(2 * layout_season.order) < 2 * season.order
            for layout_season, season in zip(layout.seasons, settings.seasons)
        ]
    )
    flat_indices = np.flatnonzero(np.outer(column_mask, column_mask)).reshape(
        column_mask.sum(), -1
    )
    gram_matrices = np.stack(
        [problem.products.take(flat_indices) for problem in problems]
    )
    if not np.isfinite(gram_matrices).all():
        raise FloatingPointError("the history holds a value that is not finite")

    prior_scales = np.repeat(
        [
            settings.trend_prior_scale,
            settings.seasonality_prior_scale,
            settings.regressor_prior_scale,
        ],
        [2, settings.seasonal_terms, regressors_end - seasons_end],
    )
    priors = Priors(
        prior_scales,
        settings.changepoint_prior_scale,
        settings.noise_prior_scale,
        settings.noise_floor,
    )
    n_obs = np.array([len(problem.columns) for problem in problems], dtype=float)
    modes = find_posterior_modes(gram_matrices, n_obs, priors)
    all_weights = np.zeros((len(problems), len(column_mask) - 1))
    all_weights[:, column_mask[:-1]] = modes.weights

    for (matrix, _, model), weights, variance, converged in zip(
        problems, all_weights, modes.variance, modes.converged
    ):
        fitted = matrix[:, :-1] @ weights
        yield model | {
            "converged": bool(converged),
            "m": weights[0],
            "k": weights[1],
            "sigma": np.sqrt(variance),
            "beta": weights[2:seasons_end],
            "regressor_weights": weights[seasons_end:regressors_end],
            "delta": weights[regressors_end:][: len(model["changepoints_t"])],
            "rmse": model["y_scale"]
            * np.linalg.norm(fitted - matrix[:, -1])
            / np.sqrt(len(fitted)),
            "fitted": model["y_scale"] * fitted,
        }
