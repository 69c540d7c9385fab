"""A linear-time Kalman filter and smoother for structural time series models, vectorized across series.

The state holds a level, a slope, and optionally time-varying regression coefficients. Arrays have time as their
first axis and series as their last. Shorter series are padded with unobserved steps.
"""

from typing import NamedTuple

import numpy as np

LEVEL, SLOPE = 0, 1


class SmootherResult(NamedTuple):
    """Per-step smoothing errors (`noise_pull`), smoothing cumulants (`state_pull`), and noise and level information.

    Dividing an error or level cumulant by the square root of its information gives the t-statistic of a shock at
    that step (de Jong and Penzer, 1998).
    """

    noise_pull: np.ndarray
    noise_information: np.ndarray
    state_pull: np.ndarray
    level_information: np.ndarray


class StateSpace(NamedTuple):
    """A state space model in which step t observes `design[t]` times the state, with noise variance `noise[t]`.

    `gaps[t]` is the time since the previous step. `drift[t]` is the process noise variance of each state component,
    and `drift[0]` is the prior variance. The slope also follows a continuous random walk with variance rate `bending`.
    """

    gaps: np.ndarray
    design: np.ndarray
    noise: np.ndarray
    drift: np.ndarray
    bending: np.ndarray

    def deviance(self, values: np.ndarray) -> np.ndarray:
        """Return -2 times the log-likelihood of each series, with the common variance scale concentrated out."""
        innovations, variances, _ = self._filter(values)
        observed = self.design[:, LEVEL]
        weighted_sse = (observed * innovations**2 / variances).sum(axis=0) + np.finfo(
            float
        ).tiny
        return observed.sum(axis=0) * np.log(weighted_sse) + (
            observed * np.log(variances)
        ).sum(axis=0)

    def smooth(self, values: np.ndarray) -> SmootherResult:
        innovations, variances, gains = self._filter(values)
        result = SmootherResult(
            np.empty_like(values),
            np.empty_like(values),
            np.empty_like(gains),
            np.empty_like(values),
        )
        cumulant = np.zeros_like(gains[0])
        information = np.zeros((len(gains[0]), *gains[0].shape))
        for t in reversed(range(len(values))):
            design = self.design[t]
            weighted_gain = np.einsum("ijs,js->is", information, gains[t])
            result.noise_pull[t] = innovations[t] / variances[t] - (
                gains[t] * cumulant
            ).sum(axis=0)
            result.noise_information[t] = 1 / variances[t] + (
                gains[t] * weighted_gain
            ).sum(axis=0)
            cumulant += design * result.noise_pull[t]
            half_update = design[:, None] * (
                design * result.noise_information[t] / 2 - weighted_gain
            )
            information += half_update + half_update.swapaxes(0, 1)
            result.state_pull[t], result.level_information[t] = (
                cumulant,
                information[LEVEL, LEVEL],
            )
            cumulant[SLOPE] += self.gaps[t] * cumulant[LEVEL]
            information[SLOPE] += self.gaps[t] * information[LEVEL]
            information[:, SLOPE] += self.gaps[t] * information[:, LEVEL]
        return result

    def states(self, smoothed: SmootherResult) -> np.ndarray:
        """Return the expected state at each step, conditional on the whole series."""
        increments = self.drift * smoothed.state_pull
        increments[:, :2] += np.einsum(
            "ijts,tjs->tis", self._bends(), smoothed.state_pull[:, :2]
        )
        increments[1:, LEVEL] += self.gaps[1:] * increments[:-1, SLOPE].cumsum(axis=0)
        return increments.cumsum(axis=0)

    def _bends(self) -> np.ndarray:
        return self.bending * np.array(
            [[self.gaps**3 / 3, self.gaps**2 / 2], [self.gaps**2 / 2, self.gaps]]
        )

    def _filter(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        innovations = np.empty_like(values)
        variances = np.empty_like(values)
        gains = np.empty_like(self.design)
        state = np.zeros_like(gains[0])
        covariance = np.zeros((len(gains[0]), *gains[0].shape))
        diagonal = np.einsum("iis->is", covariance)
        trend_noise_cov = self._bends()
        for t, design in enumerate(self.design):
            state[LEVEL] += self.gaps[t] * state[SLOPE]
            covariance[LEVEL] += self.gaps[t] * covariance[SLOPE]
            covariance[:, LEVEL] += self.gaps[t] * covariance[:, SLOPE]
            covariance[:2, :2] += trend_noise_cov[:, :, t]
            diagonal += self.drift[t]
            cross_cov = np.einsum("ijs,js->is", covariance, design)
            innovations[t] = values[t] - (design * state).sum(axis=0)
            variances[t] = (design * cross_cov).sum(axis=0) + self.noise[t]
            gains[t] = cross_cov / variances[t]
            state += gains[t] * innovations[t]
            cross_cov /= np.sqrt(variances[t])
            covariance -= cross_cov[:, None] * cross_cov
        return innovations, variances, gains
