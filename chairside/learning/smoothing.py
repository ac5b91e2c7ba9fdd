"""Multiplicative Holt-Winters with a damped trend, vectorized over many count series within a Spark task.

The recursions follow Gardner and McKenzie, "Seasonal Exponential Smoothing with Damped Trends" (1989).
Seasonality scales with the level, so it grows with a stylist's booking volume and falls to zero when they leave.
"""

from itertools import product

import numpy as np

# Grid of smoothing parameters to search: alpha (level), beta (trend) and gamma (seasonality).
_SMOOTHING_PARAM_GRID = tuple(
    product((0.05, 0.1, 0.2, 0.35, 0.6), (0.0, 0.005), (0.0, 0.1))
)
_DAMPING = 0.9

# Triangular kernel, keyed by week offset, for smoothing the initial seasonal factors.
_NEIGHBOUR_WEIGHTS = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}

# Counts can be zero, so seasonal factors need a lower bound to avoid division by zero.
_MIN_SEASONAL_FACTOR = 0.1


def holt_winters(series: np.ndarray, period: int, horizon: int) -> np.ndarray:
    """Forecast each row of ``series`` with the parameters that minimize its one-step error, clipping at zero."""
    seasonal = _initial_seasonal_factors(series, period)
    errors, forecasts = zip(
        *(
            _smooth(series, seasonal, params, horizon)
            for params in _SMOOTHING_PARAM_GRID
        ),
        strict=True
    )
    best_indices = np.argmin(errors, axis=0)
    return np.maximum(np.stack(forecasts)[best_indices, np.arange(len(series))], 0.0)


def _initial_seasonal_factors(series: np.ndarray, period: int) -> np.ndarray:
    """Estimate seasonal factors as the ratio of counts to a yearly moving average, pooled over years and nearby weeks.

    A few years of history give only a few noisy counts per week, so unpooled factors would overfit the noise.
    """
    n_steps = series.shape[1]
    prefix_sums = np.pad(series.cumsum(axis=1), ((0, 0), (1, 0)))
    start = np.clip(np.arange(n_steps) - period // 2, 0, max(n_steps - period, 0))
    stop = np.minimum(start + period, n_steps)
    moving_mean = (prefix_sums[:, stop] - prefix_sums[:, start]) / (stop - start)

    def pool_by_week(values: np.ndarray) -> np.ndarray:
        years = np.pad(values, ((0, 0), (0, -n_steps % period))).reshape(
            len(values), -1, period
        )
        return 1 + sum(
            weight * np.roll(years.sum(axis=1), lag, axis=1)
            for lag, weight in _NEIGHBOUR_WEIGHTS.items()
        )

    return np.maximum(
        pool_by_week(series) / pool_by_week(moving_mean), _MIN_SEASONAL_FACTOR
    )


def _smooth(
    series: np.ndarray,
    initial_seasonal: np.ndarray,
    params: tuple[float, float, float],
    horizon: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' sum of squared one-step errors and its forecasts for one set of smoothing parameters."""
    alpha, beta, gamma = params
    seasonal = initial_seasonal.T.copy()
    period = initial_seasonal.shape[1]
    level = series[:, : period // 4].mean(axis=1)
    trend = np.zeros_like(level)
    squared_error = np.zeros_like(level)
    for step, observed in enumerate(series.T):
        factor = seasonal[step % period]
        expected_level = level + _DAMPING * trend
        error = observed - expected_level * factor
        level = expected_level + alpha * error / factor
        trend = _DAMPING * trend + beta * error / factor
        seasonal[step % period] = np.maximum(
            factor + gamma * error / np.maximum(level, 1), _MIN_SEASONAL_FACTOR
        )
        squared_error += error**2
    forecast_steps = np.arange(horizon)
    drift = np.outer(trend, np.cumsum(_DAMPING ** (forecast_steps + 1)))
    return (
        squared_error,
        (level[:, None] + drift)
        * seasonal[(series.shape[1] + forecast_steps) % period].T,
    )
