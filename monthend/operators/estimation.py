"""Least-squares estimation of Holt-Winters parameters and initial states.

For fixed smoothing parameters the one-step errors are affine in the initial
states (level, trend and ``m`` seasons constrained to sum to zero), so the
best initial states solve a small linear least-squares problem.  The three
parameters are searched over a grid that includes the bounds, then refined
by a shrinking pattern search, always inside ``0 <= beta <= alpha <= 1`` and
``0 <= gamma <= 1 - alpha``.  Many candidates are evaluated at once as one
batched recurrence in NumPy.

This runs per series inside ``mapInPandas``: each input row already holds a
whole dense series, so no extra shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

PERIOD = 7


def _responses(y: np.ndarray, params: np.ndarray, m: int) -> np.ndarray:
    """One-step errors as affine functions of the free initial states.

    Returns ``E`` of shape (P, n, m + 2): column 0 is the error with zero
    initial state, columns 1.. the error response to each free initial state
    (level, trend, seasons 0..m-2; the last season is minus their sum).
    """
    P = params.shape[0]
    n = y.shape[0]
    k = m + 2
    z = np.zeros((P, 2 + m, k))
    z[:, 0, 1] = 1.0
    z[:, 1, 2] = 1.0
    for j in range(m - 1):
        z[:, 2 + j, 3 + j] = 1.0
    z[:, 1 + m, 3:3 + m - 1] = -1.0
    a = params[:, 0:1]
    ca = (params[:, 1] * params[:, 0])[:, None]
    g = params[:, 2:3]
    out = np.empty((n, P, k))
    unit = np.zeros(k)
    for t in range(n):
        p = 2 + t % m
        unit[0] = y[t]
        e = unit - z[:, 0] - z[:, 1] - z[:, p]
        out[t] = e
        z[:, 0] += z[:, 1] + a * e
        z[:, 1] += ca * e
        z[:, p] += g * e
    return out.transpose(1, 0, 2)


def _solve(E: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least-squares initial states per candidate and the resulting error sums."""
    e0 = E[:, :, 0]
    e1 = E[:, :, 1:]
    gram = np.einsum("pni,pnj->pij", e1, e1)
    rhs = np.einsum("pni,pn->pi", e1, e0)
    x = -np.einsum("pij,pj->pi", np.linalg.pinv(gram, rcond=1e-12), rhs)
    resid = e0 + np.einsum("pni,pi->pn", e1, x)
    return x, np.einsum("pn,pn->p", resid, resid)


def _project(p: np.ndarray) -> np.ndarray:
    a = np.clip(p[:, 0], 0.0, 1.0)
    b = np.clip(p[:, 1], 0.0, a)
    g = np.clip(p[:, 2], 0.0, 1.0 - a)
    return np.stack([a, b, g], axis=1)


def _sse(y: np.ndarray, params: np.ndarray, m: int) -> np.ndarray:
    return _solve(_responses(y, params, m))[1]


def _zoom(best: np.ndarray, step: float) -> np.ndarray:
    offs = np.arange(-2, 3) * step
    grid = np.stack(np.meshgrid(offs, offs, offs, indexing="ij"), axis=-1).reshape(-1, 3)
    return np.unique(_project(np.concatenate([best[None, :] + grid for best in best], axis=0)), axis=0)


def estimate(y: np.ndarray, m: int = PERIOD, starts: int = 2, zooms: int = 4) -> dict:
    """Parameters and initial states minimising the squared one-step error.

    A grid of step 0.1 that includes the bounds, then ``zooms`` rounds of a
    5 x 5 x 5 grid around the best ``starts`` points, each four times finer.
    Every round contains the previous best, so the error never grows.
    """
    y = np.asarray(y, dtype=float)
    cands = np.array(
        [(i / 10, j / 10, k / 10) for i in range(11) for j in range(i + 1) for k in range(11 - i)]
    )
    step = 0.1
    for _ in range(zooms + 1):
        sse = _sse(y, cands, m)
        order = np.argsort(sse, kind="stable")[:starts]
        best = cands[order]
        step /= 4
        cands = _zoom(best, step)
    params = best[:1]
    E = _responses(y, params, m)[0]
    x, *_ = np.linalg.lstsq(E[:, 1:], -E[:, 0], rcond=None)
    seasons = np.append(x[2:], -x[2:].sum())
    return {
        "alpha": float(params[0, 0]),
        "beta": float(params[0, 1]),
        "gamma": float(params[0, 2]),
        "l0": float(x[0]),
        "b0": float(x[1]),
        "s0": seasons.tolist(),
    }


def _try_estimate(y: np.ndarray, m: int) -> dict:
    """The estimates with status ``ok``, or status ``failed`` alone if they aren't finite."""
    if not np.isfinite(y).all():
        return {"status": "failed"}
    try:
        fit = estimate(y, m)
    except np.linalg.LinAlgError:
        return {"status": "failed"}
    finite = np.isfinite([*(fit[k] for k in ("alpha", "beta", "gamma", "l0", "b0")), *fit["s0"]]).all()
    return {"status": "ok", **fit} if finite else {"status": "failed"}


def estimate_frame(pdf: pd.DataFrame, m: int = PERIOD) -> pd.DataFrame:
    """Estimates for every series row of ``pdf`` (columns ``n`` and ``ys``).

    Series shorter than two cycles get status ``too_short``, those without a finite
    fit ``failed``; both have NULL estimates and don't hold up the others.
    """
    cols = {k: [] for k in ("status", "alpha", "beta", "gamma", "l0", "b0", "s0")}
    for n, ys in zip(pdf["n"], pdf["ys"]):
        fit = {"status": "too_short"} if int(n) < 2 * m else _try_estimate(np.asarray(ys, dtype=float), m)
        for k in cols:
            cols[k].append(fit.get(k))
    out = pdf.copy()
    for k, v in cols.items():
        out[k] = pd.Series(v, index=pdf.index, dtype=object if k in ("status", "s0") else float)
    return out


def fold_many(ys: list, a: float, c: float, g: float, m: int = PERIOD, horizon: int = 0) -> dict:
    """Given-parameter recurrence with the simple start for many series at once.

    The series of one batch are laid side by side (each from its own first
    day) and every time step updates all of them with one vector operation;
    a series stops updating after its last value.  The arithmetic is the
    same, in the same order, as the Spark fold, so results agree bit for bit.
    Series under two cycles get NaN results.
    """
    n = np.array([len(y) for y in ys], dtype=np.int64)
    B = len(ys)
    L = int(n.max()) if B else 0
    Y = np.zeros((B, max(L, 2 * m)))
    for i, y in enumerate(ys):
        Y[i, : n[i]] = y
    level = Y[:, :m].sum(axis=1) / m
    trend = (Y[:, m:2 * m].sum(axis=1) / m - level) / m
    seas = Y[:, :m] - level[:, None]
    sse = np.zeros(B)
    for t in range(L):
        active = t < n
        p = t % m
        y = Y[:, t]
        sp = seas[:, p]
        err = y - level - trend - sp
        new_level = a * (y - sp) + (1.0 - a) * (level + trend)
        new_trend = c * (new_level - level) + (1.0 - c) * trend
        new_sp = g * (y - level - trend) + (1.0 - g) * sp
        sse = np.where(active, sse + err * err, sse)
        seas[:, p] = np.where(active, new_sp, sp)
        level = np.where(active, new_level, level)
        trend = np.where(active, new_trend, trend)
    rows = np.arange(B)[:, None]
    ahead = seas[rows, (n[:, None] - 1 + np.arange(1, m + 1)[None, :]) % m]
    ks = np.arange(1, horizon + 1)[None, :]
    fc = level[:, None] + ks * trend[:, None] + seas[rows, (n[:, None] - 1 + ks) % m] if horizon > 0 else np.zeros((B, 0))
    short = n < 2 * m
    for arr in (level, trend, sse):
        arr[short] = np.nan
    return {"n": n, "level": level, "trend": trend, "sse": sse, "season": ahead, "forecast": fc, "short": short}


def dense_from_sparse(n, days, vals) -> list:
    """Dense daily values from day offsets and values (missing days 0)."""
    out = []
    for length, d, v in zip(n, days, vals):
        y = np.zeros(int(length))
        y[np.asarray(d, dtype=np.int64)] = np.asarray(v, dtype=float)
        out.append(y)
    return out


def fold_frame(pdf: pd.DataFrame, a: float, c: float, g: float, m: int = PERIOD, horizon: int = 0) -> pd.DataFrame:
    """``mapInPandas`` body for :func:`fold_many`: adds status, level, trend, season, sse, forecast.

    Series come dense (``ys``) or sparse (``_days``, ``_vals``); the input
    series columns are not returned.
    """
    if "ys" in pdf.columns:
        ys = list(pdf["ys"])
        out = pdf.drop(columns=["ys"])
    else:
        ys = dense_from_sparse(pdf["n"], pdf["_days"], pdf["_vals"])
        out = pdf.drop(columns=["_days", "_vals"])
    if len(pdf) == 0:
        for col in ("status", "level", "trend", "season", "sse", "forecast"):
            out[col] = pd.Series([], dtype=object)
        return out
    r = fold_many(ys, a, c, g, m, horizon)
    short = r["short"]
    out["status"] = np.where(short, "too_short", "ok")
    out["level"] = np.where(short, None, r["level"])
    out["trend"] = np.where(short, None, r["trend"])
    out["sse"] = np.where(short, None, r["sse"])
    out["season"] = [None if s else list(v) for s, v in zip(short, r["season"])]
    out["forecast"] = [None if s else list(v) for s, v in zip(short, r["forecast"])]
    return out


def _round_half_up(x: float, digits: int = 6) -> float:
    """Decimal rounding of a double's shortest text, halves away from zero (as Spark's ``round``)."""
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def grid_search(y: np.ndarray, grid: np.ndarray, m: int = PERIOD) -> tuple[float, float, float, float]:
    """Best ``(a, c, g, sse)`` of ``grid`` for one series with the simple start.

    All candidates run as lanes of one vectorised recurrence.  The winner has
    the least error rounded to 6 decimals, then the smallest a, c and g.
    """
    y = np.asarray(y, dtype=float)
    r = fold_many([y] * len(grid), grid[:, 0], grid[:, 1], grid[:, 2], m)
    rounded = np.array([_round_half_up(v) for v in r["sse"]])
    w = int(np.lexsort((grid[:, 2], grid[:, 1], grid[:, 0], rounded))[0])
    return float(grid[w, 0]), float(grid[w, 1]), float(grid[w, 2]), float(r["sse"][w])


def grid_frame(pdf: pd.DataFrame, grid: np.ndarray, m: int = PERIOD) -> pd.DataFrame:
    """``mapInPandas`` body for :func:`grid_search`: adds status, alpha, beta, gamma, sse."""
    out = pdf.copy()
    res = {k: [] for k in ("status", "alpha", "beta", "gamma", "sse")}
    for n, ys in zip(pdf["n"], pdf["ys"]):
        if int(n) < 2 * m:
            vals = ("too_short", None, None, None, None)
        else:
            vals = ("ok", *grid_search(np.asarray(ys, dtype=float), grid, m))
        for k, v in zip(res, vals):
            res[k].append(v)
    for k, v in res.items():
        out[k] = pd.Series(v, index=pdf.index, dtype=object if k == "status" else float)
    return out
