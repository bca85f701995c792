"""Gaussian fit to the distribution of signal pulls of one (dataset, trigger) scan.

Runs inside ``applyInPandas`` on at most one pull per mass hypothesis.  The
module is shipped to Python workers by value, so executors need no install.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

PULL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("dataset", "trigger")]
                           + [T.StructField(c, T.DoubleType()) for c in ("amplitude", "mu", "sigma", "mu_err", "sigma_err")])


def _gauss(x, a, mu, sigma):
    return a * np.exp(-(x - mu) ** 2 / (2 * sigma * sigma)) / (sigma * math.sqrt(2 * math.pi))


def gaussian_least_squares(x: np.ndarray, y: np.ndarray, p0: np.ndarray, iters: int = 200):
    """Levenberg-Marquardt fit of A*N(mu, sigma) to (x, y); returns parameters and their errors
    from the covariance inv(J'J) * SSR / (points - 3)."""
    p = p0.astype(float).copy()

    def resid(q):
        return _gauss(x, *q) - y

    def jac(q):
        a, mu, sg = q
        g = _gauss(x, 1.0, mu, sg)
        return np.stack([g, a * g * (x - mu) / sg ** 2, a * g * ((x - mu) ** 2 / sg ** 3 - 1 / sg)], axis=1)

    lam = 1e-3
    cost = float(np.sum(resid(p) ** 2))
    for _ in range(iters):
        j = jac(p)
        r = resid(p)
        a_mat = j.T @ j
        g = j.T @ r
        improved = False
        for _ in range(30):
            try:
                step = -np.linalg.solve(a_mat + lam * np.diag(np.diag(a_mat) + 1e-300), g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            q = p + step
            new = float(np.sum(resid(q) ** 2)) if q[2] != 0 else np.inf
            if np.isfinite(new) and new <= cost:
                converged = cost - new <= 1e-15 * max(cost, 1e-300) and np.max(np.abs(step)) <= 1e-12 * (np.max(np.abs(p)) + 1e-12)
                p, cost, lam, improved = q, new, max(lam / 10, 1e-12), True
                if converged:
                    improved = False
                break
            lam *= 10
        if not improved:
            break
    j = jac(p)
    dof = len(x) - 3
    try:
        cov = np.linalg.inv(j.T @ j) * (cost / dof if dof > 0 else np.inf)
        errs = np.sqrt(np.where(np.diag(cov) >= 0, np.diag(cov), np.nan))
    except np.linalg.LinAlgError:
        errs = np.array([np.nan] * 3)
    p[2] = abs(p[2])
    return p, errs


def fit_pulls(pdf: pd.DataFrame) -> pd.DataFrame:
    d, t = pdf["dataset"].iloc[0], pdf["trigger"].iloc[0]
    v = pdf["pull"].to_numpy(float)
    v = v[np.isfinite(v)]
    none = pd.DataFrame([[d, t, None, None, None, None, None]], columns=[f.name for f in PULL_SCHEMA.fields])
    if len(np.unique(v)) < 3:
        return none
    counts, edges = np.histogram(v, bins=25, range=(v.min(), v.max()))
    width = edges[1] - edges[0]
    dens = counts / (len(v) * width)
    centres = (edges[:-1] + edges[1:]) / 2
    p, e = gaussian_least_squares(centres, dens, np.array([1.0, v.mean(), v.std()]))
    return pd.DataFrame([[d, t, float(p[0]), float(p[1]), float(p[2]), float(e[1]), float(e[2])]],
                        columns=[f.name for f in PULL_SCHEMA.fields])



# Ship this module to Python workers by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
