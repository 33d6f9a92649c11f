"""Per-task numerical routines for the seasonal price model (Taylor and Letham, "Forecasting at Scale", 2018).

The model is ``price = trend(t) * (1 + betas . fourier) + noise`` with a piecewise-linear trend. Within one trend
segment it is linear in ``[1, fourier]`` and ``t * [1, fourier]``, so its squared error depends on the rows only through
the Gram matrix of those 30 features and the price. Gram matrices are additive, so any number of tasks can each run
``summarise_segments`` on a chunk of a series, and ``solve_posterior_mode`` then needs at most 26 small matrices,
regardless of the series length.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

MICROS_PER_DAY = 86_400_000_000
# Each seasonality's period in days and its number of harmonics. A harmonic is a sine term followed by a cosine term.
SEASONALITIES = {"daily": (1, 4), "weekly": (7, 3)}
HARMONICS = [
    (name, days, order)
    for name, (days, max_order) in SEASONALITIES.items()
    for order in range(1, max_order + 1)
]
NUM_FOURIER_TERMS = 2 * len(HARMONICS)
MAX_CHANGEPOINTS = 25

# Prior scales: normal on intercept and slope, Laplace on slope changes, normal on Fourier terms, half-normal on noise.
TREND_PRIOR_SCALE = 5.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 10.0
NOISE_PRIOR_SCALE = 0.5

# Noise floor: a series with no more rows than parameters can be fitted exactly, which would give the priors no weight.
_MIN_NOISE = 1e-5
# A fit has converged once a step lowers the cost by less than this per row, roughly the relative change in its error.
_RELATIVE_TOLERANCE = 1e-10
# Only a safeguard against non-termination. A fit that reaches this limit is marked as not converged.
_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-6


class SegmentStats(NamedTuple):
    """Sufficient statistics for the rows in each trend segment. Times are in market-time microseconds."""

    segment: np.ndarray
    first_at: np.ndarray
    last_at: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gram: np.ndarray


def segment_bounds(size: int) -> np.ndarray:
    """Return the zero-based start index of each trend segment, followed by the series length.

    Changepoints are evenly spaced over the first 80% of the rows.
    """
    last_changepoint = max(4 * size // 5 - 1, 0)
    return np.append(
        np.rint(
            np.linspace(
                0, last_changepoint, min(MAX_CHANGEPOINTS, last_changepoint) + 1
            )
        ).astype(np.int64),
        size,
    )


def waves(times: np.ndarray) -> np.ndarray:
    """Return the seasonal Fourier features, with one row per timestamp."""
    periods, orders = np.array(
        [(days * MICROS_PER_DAY, order) for _, days, order in HARMONICS]
    ).T
    angles = times[:, None] % periods * (2 * np.pi * orders / periods)
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(times), NUM_FOURIER_TERMS
    )


def summarise_segments(
    times: np.ndarray,
    y: np.ndarray,
    origin: int,
    offset: int,
    train_sizes: Sequence[int],
) -> Iterator[SegmentStats]:
    """Yield the segment statistics of a contiguous chunk of a series, once for each of ``train_sizes``.

    Each fit trains on a prefix of the series of that length. The series starts at time ``origin``, and ``offset`` of
    its rows precede this chunk. Each row's Gram contribution is computed only once, regardless of the number of fits.
    """
    seasonal = np.column_stack([np.ones(len(times)), waves(times)])
    design = np.column_stack(
        [seasonal, seasonal * ((times - origin) / MICROS_PER_DAY)[:, None], y]
    )
    bounds_per_fit = [
        np.clip(segment_bounds(size) - offset, 0, len(times)) for size in train_sizes
    ]
    split_points = np.unique(np.concatenate([[0, len(times)], *bounds_per_fit]))
    cumulative_gram = np.cumsum(
        [block.T @ block for block in np.split(design, split_points[:-1])], axis=0
    )
    block_mins = np.minimum.reduceat(y, split_points[:-1])
    block_maxes = np.maximum.reduceat(y, split_points[:-1])
    for bounds in bounds_per_fit:
        segment_ids = np.flatnonzero(np.diff(bounds))
        starts = bounds[segment_ids]
        ends = bounds[segment_ids + 1]
        start_blocks = np.searchsorted(split_points, starts)
        end_blocks = np.searchsorted(split_points, ends)
        yield SegmentStats(
            segment_ids,
            times[starts],
            times[ends - 1],
            np.minimum.reduceat(block_mins[: end_blocks[-1]], start_blocks),
            np.maximum.reduceat(block_maxes[: end_blocks[-1]], start_blocks),
            (cumulative_gram[end_blocks] - cumulative_gram[start_blocks]).reshape(
                len(segment_ids), -1
            ),
        )


def solve_posterior_mode(segments: SegmentStats) -> dict:
    """Compute a series' MAP estimate, with time scaled to [0, 1] and prices scaled by their maximum absolute value."""
    basis_size = 1 + NUM_FOURIER_TERMS
    gram = segments.gram.reshape(-1, 2 * basis_size + 1, 2 * basis_size + 1)
    size = round(gram[:, 0, 0].sum())
    first_at = int(segments.first_at[0])
    last_at = int(segments.last_at[-1])
    time_span = max(last_at - first_at, 1)
    y_min = segments.low.min()
    y_max = segments.high.max()
    y_scale = max(-y_min, y_max) or 1.0
    changepoints = (segments.first_at[1:] - first_at) / time_span

    if y_min == y_max:
        params = np.append(
            y_min / y_scale, np.zeros(1 + len(changepoints) + NUM_FOURIER_TERMS)
        )
        sse = 0.0
        converged = True
    else:
        scale_factors = np.repeat(
            [1, MICROS_PER_DAY / time_span, 1 / y_scale], [basis_size, basis_size, 1]
        )
        params, sse, converged = _Posterior(
            gram * np.outer(scale_factors, scale_factors), changepoints, size
        ).mode()
    return {
        "n": size,
        "first_at": first_at,
        "last_at": last_at,
        "y_scale": y_scale,
        "changepoints": changepoints,
        "intercept": params[0],
        "slope": params[1],
        "deltas": params[2:-NUM_FOURIER_TERMS],
        "betas": params[-NUM_FOURIER_TERMS:],
        "sigma": math.sqrt(_optimal_noise_variance(sse, size)),
        "rmse": y_scale * math.sqrt(sse / size),
        "converged": converged,
    }


class _Posterior:
    """The posterior over ``[intercept, slope, deltas, betas]``, with the noise variance profiled out."""

    def __init__(self, gram: np.ndarray, changepoints: np.ndarray, size: int):
        self.gram, self.size = gram, size
        num_changepoints = len(changepoints)
        # Linear map from the trend parameters to each segment's intercept and slope.
        self.lines = np.zeros((num_changepoints + 1, 2, num_changepoints + 2))
        self.lines[:, :, :2] = np.eye(2)
        self.lines[:, 1, 2:] = np.tri(num_changepoints + 1, num_changepoints, -1)
        self.lines[:, 0, 2:] = -self.lines[:, 1, 2:] * changepoints
        self.ridge = np.repeat(
            [TREND_PRIOR_SCALE**-2, 0, SEASONALITY_PRIOR_SCALE**-2],
            [2, num_changepoints, NUM_FOURIER_TERMS],
        )
        self.lasso = np.repeat(
            [0, 1 / CHANGEPOINT_PRIOR_SCALE, 0],
            [2, num_changepoints, NUM_FOURIER_TERMS],
        )

    def mode(self) -> tuple[np.ndarray, float, bool]:
        """Return the MAP parameters, their sum of squared errors, and whether the Gauss-Newton iteration converged."""
        params = np.zeros(len(self.ridge))
        params[0] = self.gram[:, 0, -1].sum() / self.size
        cost, sse = self._cost(params)
        for _ in range(_MAX_ITERATIONS):
            direction = self._proposal(params, self._variance(sse)) - params
            for step_size in 0.5 ** np.arange(20):
                if (trial := self._cost(params + step_size * direction))[0] < cost:
                    break
            else:
                return params, sse, True
            improvement, params, (cost, sse) = (
                cost - trial[0],
                params + step_size * direction,
                trial,
            )
            if improvement < _RELATIVE_TOLERANCE * self.size:
                return params, sse, True
        return params, sse, False

    def _factors(self, params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-segment trend coefficients, seasonal coefficients, and weights giving a row's negated residual."""
        trend_coefs = self.lines @ params[:-NUM_FOURIER_TERMS]
        seasonal_coefs = np.append(1, params[-NUM_FOURIER_TERMS:])
        weights = np.column_stack(
            [
                (trend_coefs[:, :, None] * seasonal_coefs).reshape(
                    len(trend_coefs), -1
                ),
                -np.ones(len(trend_coefs)),
            ]
        )
        return trend_coefs, seasonal_coefs, weights[:, :, None]

    def _variance(self, sse: float) -> float:
        return max(_optimal_noise_variance(sse, self.size), _MIN_NOISE**2)

    def _cost(self, params: np.ndarray) -> tuple[float, float]:
        """Return the negative log posterior, up to a constant, and the sum of squared errors."""
        weights = self._factors(params)[2]
        sse = max(np.vdot(weights, self.gram @ weights), 0.0)
        variance = self._variance(sse)
        fit_cost = (
            self.size * math.log(variance)
            + sse / variance
            + variance / NOISE_PRIOR_SCALE**2
        )
        return (fit_cost + self.ridge @ params**2) / 2 + self.lasso @ np.abs(
            params
        ), sse

    def _proposal(self, params: np.ndarray, variance: float) -> np.ndarray:
        """Return the posterior mode of the model linearised around ``params``."""
        trend_coefs, seasonal_coefs, weights = self._factors(params)
        trend_jacobian = self.lines[:, :, None, :] * seasonal_coefs[:, None]
        seasonal_jacobian = trend_coefs[:, :, None, None] * np.eye(
            1 + NUM_FOURIER_TERMS, NUM_FOURIER_TERMS, -1
        )
        jacobian = np.concatenate([trend_jacobian, seasonal_jacobian], axis=3).reshape(
            len(trend_coefs), -1, len(params)
        )
        scaled_jacobian_t = jacobian.reshape(-1, len(params)).T / variance
        hessian = scaled_jacobian_t @ (self.gram[:, :-1, :-1] @ jacobian).reshape(
            -1, len(params)
        )
        # Slight diagonal damping keeps the system solvable when the rows don't determine every parameter.
        hessian += np.diag(1e-13 * hessian.diagonal())
        linear_term = (
            hessian @ params - scaled_jacobian_t @ (self.gram[:, :-1] @ weights).ravel()
        )
        return _solve_lasso(
            hessian + np.diag(self.ridge), linear_term, self.lasso, params
        )


def _optimal_noise_variance(sse: float, size: int) -> float:
    """Return the noise variance that maximises the posterior for a given sum of squared errors."""
    return 2 * sse / (size + math.sqrt(size * size + 4 * sse / NOISE_PRIOR_SCALE**2))


def _solve_lasso(
    hessian: np.ndarray, linear_term: np.ndarray, penalty: np.ndarray, x0: np.ndarray
) -> np.ndarray:
    """Minimise ``x'Hx / 2 - linear_term'x + penalty'|x|`` by feature-sign search (Lee, Battle, Raina and Ng, 2007).

    Neighbouring changepoints are almost collinear, so coordinate descent would converge very slowly.
    """
    x, unpenalised = x0.copy(), penalty == 0
    sign = np.where(unpenalised, 0, np.sign(x))
    for _ in range(10 * len(x)):
        active = np.flatnonzero(unpenalised | (sign != 0))
        candidate = np.zeros(len(x))
        candidate[active] = np.linalg.solve(
            hessian[active[:, None], active], (linear_term - penalty * sign)[active]
        )
        if len(sign_flips := np.flatnonzero(candidate * sign < 0)):
            step_sizes = x[sign_flips] / (x[sign_flips] - candidate[sign_flips])
            if step_sizes.min() <= 0:
                break
            x += step_sizes.min() * (candidate - x)
            x[sign_flips[step_sizes.argmin()]] = sign[
                sign_flips[step_sizes.argmin()]
            ] = 0
            continue
        x = candidate
        neg_gradient = linear_term - hessian @ x
        neg_gradient[active] = 0
        max_violation_idx = np.argmax(np.abs(neg_gradient) - penalty)
        if (
            abs(neg_gradient[max_violation_idx])
            <= penalty[max_violation_idx] + _TOLERANCE
        ):
            break
        sign[max_violation_idx] = np.sign(neg_gradient[max_violation_idx])
    return x
