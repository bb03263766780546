"""Training jobs that fit one model per series and persist the models under a run ID."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.dates import timestamp, utc_now
from tillcast.functions.values import all_not_null
from tillcast.operators import design, fitting, quality, registry, regression, scoring
from tillcast.operators.sales import (
    filter_series,
    sales_days_since,
    deduplicate_sales,
    filter_lookback_window,
)
from tillcast.operators.skew import HotKeys
from tillcast.plans.readers import read_series_days
from tillcast.schemas import SERIES_KEY
from tillcast.session import run_concurrently
from tillcast.settings import (
    DEFAULT_AS_OF,
    DEFAULT_SETTINGS,
    LOOKBACK_DAYS,
    ModelSettings,
    with_max_seasonal_orders,
)
from tillcast.sources.inputs import Inputs, read_table
from tillcast.sources.locations import materialize
from tillcast.sources.warehouse import Warehouse, make_run_id

log = logging.getLogger(__name__)

STATUSES = ("fitted", "unconverged", "short", "failed")
WEEKLY, REFIT = "training", "refit"


@dataclass(frozen=True)
class TrainingRun:
    """A handle for saving and loading the models of one training run."""

    warehouse: Warehouse
    run_id: str
    settings: ModelSettings = DEFAULT_SETTINGS

    @classmethod
    def load(cls, warehouse: Warehouse, run_id: str) -> TrainingRun:
        """Load a finished run with its logged settings. "latest" selects the weekly run with the latest run date."""
        if run_id == "latest":
            run_id = max(
                (
                    run
                    for run in warehouse.finished_runs()
                    if run.startswith(f"{WEEKLY}-")
                ),
                default=run_id,
            )
        log_entry = warehouse.run_log.read([run_id]).first()
        if log_entry is None:
            raise LookupError(f"no finished run {run_id} in {warehouse.root.path}")
        return cls(warehouse, run_id, ModelSettings.from_params(log_entry.params))

    def save_models(self, trained_df: DataFrame) -> DataFrame:
        """Overwrite this run's models with the output of ``fitting.train`` and return the stored rows."""
        metadata_columns = {
            "model_id": F.xxhash64(F.lit(self.run_id), *SERIES_KEY),
            "run_id": F.lit(self.run_id),
            "created_at": timestamp(utc_now()),
            "model_version": F.lit(self.settings.model_version),
        }
        return self.warehouse.models.put(
            self.run_id, trained_df.withColumns(metadata_columns)
        )

    def save(self, trained_df: DataFrame) -> TrainingRun:
        """Save the models and log the run with its settings, series counts by status and mean RMSE."""
        saved_df = self.save_models(trained_df)
        status_counts = [
            F.count_if(F.col("status") == status).alias(f"{status}_series")
            for status in STATUSES
        ]
        metrics = saved_df.agg(*status_counts, F.avg("rmse").alias("mean_rmse"))
        self.warehouse.log_run(self.run_id, self.settings.to_params(), metrics)
        return self

    def outcomes(self) -> DataFrame:
        """Return one row per series in the run, with its ``status`` and a ``reason`` if it has no valid model."""
        return self.warehouse.models.read([self.run_id])

    def models(self) -> DataFrame:
        """Return only the rows that contain a model."""
        return self.outcomes().filter(all_not_null("sigma"))


def models_in_force(
    warehouse: Warehouse, inputs: Inputs, before: date = date.max
) -> tuple[DataFrame, ModelSettings]:
    """Return the models from the latest weekly run and subsequent refits, plus common settings for scoring them.

    Falls back to the ``saved_models`` input table if there is no weekly run yet. The ``before`` cutoff is inclusive
    for weekly runs and exclusive for refits.
    """
    finished_runs = warehouse.finished_runs()
    weekly = [
        run
        for run in finished_runs
        if f"{WEEKLY}-" < run <= make_run_id(WEEKLY, before)
    ][-1:]
    min_refit_id = weekly[0].replace(WEEKLY, REFIT) if weekly else f"{REFIT}-"
    refits = [
        run for run in finished_runs if min_refit_id <= run < make_run_id(REFIT, before)
    ]
    sources = [
        (run.outcomes(), run.settings)
        for run in (TrainingRun.load(warehouse, run) for run in weekly + refits)
    ]
    if not weekly:
        sources.insert(
            0, (read_table(warehouse.spark, inputs, "saved_models"), DEFAULT_SETTINGS)
        )
    # Scoring reads changepoints from each model, so runs with different changepoint settings can share a layout.
    layout = with_max_seasonal_orders(
        [
            replace(cfg, changepoints=0, changepoint_range=1)
            for _, cfg in reversed(sources)
        ]
    )
    columns = [
        *SERIES_KEY,
        *registry.RECENCY_ORDER,
        *registry.CURVE_COLUMNS,
        "model_version",
    ]
    model_dfs = (
        registry.pad_to_layout(df, cfg, layout).select(columns) for df, cfg in sources
    )
    return reduce(DataFrame.union, model_dfs), layout


def validate_fits(warehouse: Warehouse, run_id: str, fits: DataFrame) -> DataFrame:
    """Materialize trial fits and write those that failed or did not converge to the ``unsound_fits`` table."""
    fits = materialize(fits.drop("input_example"), "fits")
    invalid_fits = warehouse.save_report(
        "unsound_fits", run_id, fitting.unsound_fits(fits)
    )
    if count := invalid_fits.count():
        log.warning(
            "%d fits of run %s failed or did not converge; see the table unsound_fits",
            count,
            run_id,
        )
    return fits


def train_with_selected_settings(
    series: DataFrame, selected: DataFrame, settings: ModelSettings
) -> tuple[DataFrame, ModelSettings]:
    """Fit each series with its ``selected`` prior scale and yearly order, if any. Return the models and their layout."""
    param_names = ["changepoint_prior_scale", "yearly_order"]
    overrides = selected.select(
        *SERIES_KEY, F.col(param_names[0]).cast("double"), param_names[1]
    )
    defaults = {name: getattr(settings, name) for name in param_names}
    series = materialize(
        series.join(overrides, SERIES_KEY, "left").fillna(defaults), "tuned_histories"
    )
    variants = {
        settings,
        *(
            replace(settings, **row.asDict())
            for row in overrides.select(param_names).distinct().collect()
        ),
    }
    layout = with_max_seasonal_orders([settings, *variants])

    def train_variant(cfg: ModelSettings) -> DataFrame:
        scale_matches, order_matches = (
            F.col(name) == getattr(cfg, name) for name in param_names
        )
        return registry.pad_to_layout(
            fitting.train(series.filter(scale_matches & order_matches), cfg),
            cfg,
            layout,
        )

    return reduce(DataFrame.union, map(train_variant, variants)), layout


def train_on_window(
    run: TrainingRun,
    sales: DataFrame,
    as_of: date,
    lookback_days: int = LOOKBACK_DAYS,
    shared: bool = False,
) -> DataFrame:
    """Overwrite the sales table with the lookback window ending at ``as_of``, write reports and train under ``run``.

    Fits every eligible series. With ``shared``, fits only the first and stores its history with the model. Returns the
    window's ``series_coverage``, which is reused for the readiness report, hot key detection and selecting that series.
    """
    warehouse = run.warehouse
    window_sales = warehouse.overwrite_sales(
        filter_lookback_window(sales, as_of, lookback_days)
    )
    coverage, _ = run_concurrently(
        warehouse.spark,
        lambda: quality.series_coverage(window_sales),
        lambda: warehouse.save_report(
            "quality_reports", run.run_id, quality.quality_report(window_sales)
        ),
    )

    def train() -> None:
        training_sales = (
            _first_eligible_series(window_sales, coverage) if shared else window_sales
        )
        daily_sales = deduplicate_sales(
            training_sales, HotKeys.of(coverage, SERIES_KEY, "record_count")
        )
        run.save(
            fitting.train(
                fitting.histories(daily_sales, F.max("history_rows")),
                run.settings,
                keep_history=shared,
            )
        )

    readiness = quality.readiness_report(coverage)
    run_concurrently(
        warehouse.spark,
        train,
        lambda: warehouse.save_report("readiness_reports", run.run_id, readiness),
    )
    return coverage


def _first_eligible_series(sales: DataFrame, coverage: DataFrame) -> DataFrame:
    series_key = fitting.first_eligible(coverage)
    return sales.limit(0) if series_key is None else filter_series(sales, *series_key)


def train_weekly(
    warehouse: Warehouse,
    sales: DataFrame,
    as_of: date,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> TrainingRun:
    """Run weekly training for ``as_of`` and return the run. A rerun overwrites only that run's models."""
    run = TrainingRun(warehouse, make_run_id(WEEKLY, as_of), settings)
    train_on_window(run, sales, as_of)
    return run


def weekly_training_run(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fit every eligible series on its last 91 days, save the models, and log the run.

    A series is eligible with at least 90 records on two or more dates; ineligible series are saved with a reason. Also
    overwrites the sales table with the window and writes quality and readiness reports. Returns one row per model.
    """
    run = train_weekly(
        warehouse or Warehouse(spark),
        read_table(spark, inputs, "raw_sales_data"),
        as_of,
        settings,
    )
    return run.models().select(
        *SERIES_KEY,
        "n_obs",
        "first_date",
        "last_date",
        "y_scale",
        "input_example",
        "rmse",
    )


def drifted_model_refit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Between weekly runs, refit only the eligible series whose active model has drifted or is missing.

    The new models are fitted on the last 91 days, saved as a run and become the active models. Each output row has the
    ID of the replaced model and its RMSE over all sales days since it was trained.
    """
    warehouse = warehouse or Warehouse(spark)
    sales = read_table(spark, inputs, "raw_sales_data").filter(F.col("date") <= as_of)
    models, layout = models_in_force(warehouse, inputs, before=as_of)
    window_histories = fitting.histories(
        deduplicate_sales(filter_lookback_window(sales, as_of)), F.max("history_rows")
    )
    series, active_models = run_concurrently(
        spark,
        lambda: materialize(window_histories, "histories"),
        lambda: materialize(
            registry.current_models(models, *registry.CURVE_COLUMNS, settings=layout),
            "models_in_force",
        ),
    )
    out_of_sample = fitting.histories(
        sales_days_since(sales, active_models.agg(F.date_add(F.min("last_date"), 1)))
    )
    drift = scoring.detect_drift(active_models, out_of_sample, layout).select(
        *SERIES_KEY, "drifted", F.col("rmse").alias("replaced_rmse")
    )
    to_refit = materialize(
        series.select(*SERIES_KEY)
        .join(
            active_models.select(
                *SERIES_KEY, F.col("model_id").alias("replaced_model_id")
            ),
            SERIES_KEY,
            "left",
        )
        .join(drift, SERIES_KEY, "left")
        .filter(F.col("drifted") | F.col("replaced_model_id").isNull()),
        "due_series",
    )
    run = TrainingRun(warehouse, make_run_id(REFIT, as_of), settings)
    run.save(fitting.train(series.join(to_refit, SERIES_KEY, "left_semi"), settings))
    return (
        run.models()
        .join(to_refit, SERIES_KEY)
        .select(*SERIES_KEY, "replaced_model_id", "replaced_rmse", "n_obs", "rmse")
    )


def series_model_fit(
    spark: SparkSession,
    inputs: Inputs,
    *,
    run_date: date = DEFAULT_AS_OF,
    settings: ModelSettings = DEFAULT_SETTINGS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Fit every eligible series on its full history, save the models under ``run_date``, and return the fitted values.

    Series that did not converge are counted in the run log and flagged in their saved rows.
    """
    series = fitting.histories(read_series_days(spark, inputs))
    run = TrainingRun(
        warehouse or Warehouse(spark), make_run_id("fit", run_date), settings
    )
    models = run.save(fitting.train(series, settings, keep_history=True)).models()
    return models.select(
        *SERIES_KEY, F.inline(F.arrays_zip("history", "fitted"))
    ).select(*SERIES_KEY, "history.*", "fitted")


def model_design_rows(
    spark: SparkSession, inputs: Inputs, *, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the design matrix of each series with enough history, for inspection or for fitting other model types.

    Time is scaled to [0, 1] per series, sales are divided by their maximum absolute value, and ``terms`` holds each
    day's Fourier terms.
    """
    return design.build_design_matrix(read_series_days(spark, inputs), settings)


def trend_changepoints(
    spark: SparkSession, inputs: Inputs, *, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the candidate trend changepoints of each series.

    Up to 25 are evenly spaced over the first 80% of its sales days, so the trend does not overfit the most recent days.
    """
    return design.changepoints(read_series_days(spark, inputs), settings)


def calendar_effect_regression(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Regress demand on calendar effects for each series with enough history.

    Returns five interpretable coefficients for planners: base level, annual growth, and the uplift in units for
    weekends, holidays and the annual seasonal peak.
    """
    return regression.fit_calendar_effects(read_series_days(spark, inputs))
