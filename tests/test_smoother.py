"""The Kalman smoother and its joint draws against exact small cases."""

import numpy as np

from aerogap.operators.smoother import kalman_smooth


def _two_series(t_len: int = 60, seed: int = 3):
    rng = np.random.default_rng(seed)
    phi = np.array([0.8, 0.5])
    sigma = np.broadcast_to(np.array([[0.2, 0.05], [0.05, 0.3]]), (t_len, 2, 2)).copy()
    v0 = sigma[0] / (1 - np.outer(phi, phi))
    obs = rng.normal(0.0, 0.5, (t_len, 2))
    obs[10:18, 0] = np.nan          # a run of gaps in one series
    obs[30, :] = np.nan             # a day with both series missing
    noise = np.full((t_len, 2), 0.1)
    return obs, noise, phi, sigma, v0


def test_single_day_update_is_the_exact_posterior():
    # One day, one series: prior N(0, v), observation with variance r.
    obs = np.array([[1.5]])
    means, variances, _ = kalman_smooth(obs, np.array([[0.5]]), np.array([0.7]),
                                        np.array([[[2.0]]]), np.array([[2.0]]))
    assert np.isclose(means[0, 0], 2.0 / 2.5 * 1.5)
    assert np.isclose(variances[0, 0], 2.0 * 0.5 / 2.5)


def test_joint_draws_reproduce_smoothed_moments():
    obs, noise, phi, sigma, v0 = _two_series()
    means, variances, draws = kalman_smooth(obs, noise, phi, sigma, v0, draws=20000,
                                            rng=np.random.default_rng(7))
    assert draws.shape == (20000, 60, 2)
    assert np.allclose(draws.mean(axis=0), means, atol=0.02)
    assert np.allclose(draws.var(axis=0), variances, rtol=0.06, atol=0.003)


def test_gaps_have_larger_variance_than_observed_days():
    obs, noise, phi, sigma, v0 = _two_series()
    _, variances, _ = kalman_smooth(obs, noise, phi, sigma, v0)
    assert variances[14, 0] > variances[5, 0]
    assert variances[30, 1] > variances[29, 1]
