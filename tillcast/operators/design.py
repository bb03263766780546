"""Per-series model inputs as DataFrames, for inspecting a model or fitting a different one on the same data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.curve import fourier_terms, scaled_time
from tillcast.operators.sales import by_date, series_window
from tillcast.schemas import SALES_KEY, SERIES_KEY
from tillcast.settings import DEFAULT_SETTINGS, MIN_HISTORY, ModelSettings


def _series_range_columns() -> dict[str, Column]:
    return {
        "n_obs": F.count("*").over(series_window()),
        "first_date": F.min("date").over(series_window()),
        "last_date": F.max("date").over(series_window()),
    }


def build_design_matrix(
    sales: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    min_days: int = MIN_HISTORY,
) -> DataFrame:
    """Return time scaled to 0..1, sales scaled to -1..1 and Fourier ``terms`` for series with at least ``min_days`` days."""
    max_abs_sales = F.max(F.abs(F.col("sales").cast("double"))).over(series_window())
    return (
        sales.withColumns(
            _series_range_columns() | {"y_scale": F.greatest(max_abs_sales, F.lit(1.0))}
        )
        .filter(F.col("n_obs") >= min_days)
        .select(
            *SALES_KEY,
            scaled_time().alias("t"),
            "y_scale",
            (F.col("sales") / F.col("y_scale")).alias("y_scaled"),
            fourier_terms(settings).alias("terms"),
        )
    )


def changepoints(
    sales: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return trend changepoints: evenly spaced daily sales rows in the first ``changepoint_range`` of each series."""
    max_row_index = F.floor(F.col("n_obs") * settings.changepoint_range) - 1
    num_changepoints = F.least(F.lit(settings.changepoints), max_row_index)
    spacing = F.try_divide(max_row_index, num_changepoints)
    # Spacing is at least one row, so a row is a changepoint if and only if the nearest changepoint rounds to its index.
    nearest_changepoint = F.rint(F.col("row_index") / spacing).cast("int")
    return (
        sales.withColumns(
            _series_range_columns() | {"row_index": F.row_number().over(by_date()) - 1}
        )
        .withColumn("j", nearest_changepoint)
        .filter(
            F.col("j").between(1, num_changepoints)
            & (F.rint(F.col("j") * spacing) == F.col("row_index"))
        )
        .select(*SERIES_KEY, "j", "row_index", "date", scaled_time().alias("t"))
    )
