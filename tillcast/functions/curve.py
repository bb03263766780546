"""Expressions that evaluate the additive model on rows containing the model's parameters and a ``date``.

With ``t`` scaled from 0 on ``first_date`` to 1 on ``last_date``, the prediction in units sold is::

    y_scale * (m + k*t + sum(delta * max(0, t - changepoints_t)) + sum(beta * fourier_terms(date)))

The formulas are written as SQL expressions, which stay close to the math and each need only one call to Spark.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.settings import ModelSettings, Seasonality


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, value) -> total + value)"


def _parse_expressions(**expressions: str) -> dict[str, Column]:
    return {name: F.expr(expression) for name, expression in expressions.items()}


def _fourier_terms_sql(seasonality: Seasonality) -> list[str]:
    """Return SQL for a seasonality's sine and cosine terms at ``date``, with time measured from the Unix epoch."""
    cycles = f"(unix_date(date) / {seasonality.period!r}D)"
    return [
        f"{trig_func}({2 * math.pi * harmonic!r}D * ({cycles} - floor({cycles})))"
        for harmonic in range(1, seasonality.order + 1)
        for trig_func in ("sin", "cos")
    ]


def scaled_time() -> Column:
    """Return ``t``, the date scaled to the training range: 0 on ``first_date`` and 1 on ``last_date``."""
    return F.expr(
        "try_divide(datediff(date, first_date), datediff(last_date, first_date))"
    )


def fourier_terms(settings: ModelSettings) -> Column:
    """Return an array of Fourier terms for ``date``, ordered by seasonality with each sine before its cosine."""
    terms = [
        term
        for seasonality in settings.seasons
        for term in _fourier_terms_sql(seasonality)
    ]
    return F.expr(f"array({', '.join(terms)})").cast("array<double>")


def mean_abs_slope_change() -> Column:
    """Return the model's mean absolute slope change, or 0 if it has no changepoints."""
    return F.expr(
        f"{_array_sum_sql('transform(delta, change -> abs(change))')} / greatest(size(delta), 1)"
    )


def model_constants() -> dict[str, Column]:
    """Return the array aggregates that ``parts`` needs, to be computed once per model rather than once per date."""
    last_segment = _parse_expressions(
        last_changepoint="coalesce(array_max(changepoints_t), double('-inf'))",
        last_offset=f"m - {_array_sum_sql('zip_with(delta, changepoints_t, (change, since) -> change * since)')}",
        last_slope=f"k + {_array_sum_sql('delta')}",
    )
    return last_segment | {"typical_change": mean_abs_slope_change()}


def parts(settings: ModelSettings) -> dict[str, Column]:
    """Compute ``trend`` and seasonalities in units, and scaled ``trend_variance``, from ``t`` and ``model_constants``.

    The trend is linear after the last changepoint. Its variance assumes that future changepoints occur at random
    after the training range, at the historical rate, with Laplace slope changes of scale ``typical_change``.
    """
    hinge_sum = _array_sum_sql(
        "zip_with(delta, changepoints_t, (change, since) -> change * greatest(0D, t - since))"
    )
    expressions = {
        "trend": f"y_scale * if(t >= last_changepoint, last_offset + last_slope * t, m + k * t + {hinge_sum})",
        "trend_variance": "if(t > 1, 2 * size(delta) * pow(typical_change, 2) * pow(t - 1, 3) / 3, 0D)",
    }
    beta_offset = 0
    for seasonality in settings.seasons:
        products = [
            f"beta[{index}] * {term}"
            for index, term in enumerate(_fourier_terms_sql(seasonality), beta_offset)
        ]
        expressions[seasonality.name] = f"y_scale * ({' + '.join(products) or '0D'})"
        beta_offset += len(products)
    return _parse_expressions(**expressions)


def forecast_totals(settings: ModelSettings) -> dict[str, Column]:
    """Compute ``yhat``, component totals and Gaussian prediction intervals from ``parts`` and ``regressor_effect``."""
    additive = " + ".join(
        [*(seasonality.name for seasonality in settings.seasons), "regressor_effect"]
    )
    yhat = f"trend + ({additive})"
    trend_margin = f"{settings.z_score!r}D * abs(y_scale) * sqrt(trend_variance)"
    margin = (
        f"{settings.z_score!r}D * abs(y_scale) * sqrt(sigma * sigma + trend_variance)"
    )
    return _parse_expressions(
        additive_terms=additive,
        multiplicative_terms="0D",
        trend_lower=f"trend - {trend_margin}",
        trend_upper=f"trend + {trend_margin}",
        yhat=yhat,
        yhat_lower=f"{yhat} - {margin}",
        yhat_upper=f"{yhat} + {margin}",
    )
