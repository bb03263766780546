"""Jobs that evaluate stored forecasts against actual sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import accuracy
from tillcast.settings import DEFAULT_AS_OF, HORIZON_DAYS
from tillcast.sources.inputs import Inputs, read_table


def _read_forecasts_and_sales(
    spark: SparkSession, inputs: Inputs
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, inputs, "forecasts"), read_table(
        spark, inputs, "raw_sales_data"
    )


def forecast_accuracy_by_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute forecast error metrics per series, to identify those that need a better model.

    Each day is evaluated against the latest forecast created before that day. Positive ``bias`` means over-forecasting.
    """
    return accuracy.accuracy_by_series(*_read_forecasts_and_sales(spark, inputs))


def forecast_accuracy_by_lead(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute forecast error and prediction interval coverage by model version and lead time.

    ``coverage`` is the fraction of actuals within the interval, and should be close to 0.95.
    """
    return accuracy.accuracy_by_version_and_lead(
        *_read_forecasts_and_sales(spark, inputs)
    )


def forecast_skill_by_store(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each store's forecasts with a seasonal naive baseline: the last known sales for the same weekday.

    Both are evaluated on the same days. An ``error_ratio`` below 1 means the forecasts outperform the baseline.
    """
    return accuracy.skill_by_store(*_read_forecasts_and_sales(spark, inputs))


def sales_outside_bounds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List days with sales outside the prediction interval, which may indicate stock-outs, events or data entry errors.

    Each day is evaluated against the latest forecast created before that day. ``excess`` is the distance beyond the
    breached bound.
    """
    return accuracy.find_interval_breaches(*_read_forecasts_and_sales(spark, inputs))


def approx_forecast_error_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and 95% range of relative forecast errors for each lead time.

    Relative error is ``(sales - yhat) / max(yhat, 1)``. The range shows how wide a well-calibrated prediction interval
    would be.
    """
    return accuracy.relative_error_quantiles(*_read_forecasts_and_sales(spark, inputs))


def calibrated_forecast_intervals(
    spark: SparkSession,
    inputs: Inputs,
    *,
    as_of: date = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    coverage: float = accuracy.DEFAULT_COVERAGE,
) -> DataFrame:
    """Calibrate the prediction intervals of upcoming forecasts to the target ``coverage``.

    ``stretch`` is the scale factor that past intervals with the same lead time would have needed. If there are too few
    of them, it is null and the stored interval is left unchanged.
    """
    return accuracy.calibrate_intervals(
        *_read_forecasts_and_sales(spark, inputs), as_of, horizon, coverage
    )
