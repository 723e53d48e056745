"""Keyed random draws as Spark column expressions.

Every draw is a pure function of ``(seed, stream, key columns)``: a 64-bit
xxhash of the seed and stream name together with the row's key. The same key
always gets the same value, whatever the partitioning, row order, executor
count or retry, so any stage can be recomputed after a lost executor and
still give identical rows. Each draw takes its own stream name so draws stay
independent. Keys must be non-NULL.
"""

from __future__ import annotations

import math
import secrets
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from carecohort.model import DEFAULT_SEED

_TWO_POW_53 = float(2 ** 53)


def _as_col(key) -> Column:
    return key if isinstance(key, Column) else F.col(key)


def uniform(stream: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """A uniform draw strictly inside (0, 1), keyed by the given columns."""
    h = F.xxhash64(F.lit(f"{seed}:{stream}"), *[_as_col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def uniform_of_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The draws of :func:`uniform` inside a task, for keys that end in a long.

    ``hashes`` are the unsigned xxhash64 values of all that comes before the last key, ``values``.
    """
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                                 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def rotated(x, bits):
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    h = (hashes + p5 + np.uint64(8)) ^ (rotated(values.astype(np.uint64) * p2, 31) * p1)
    h = rotated(h, 27) * p1 + p4
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h ^= h >> np.uint64(32)
    return ((h >> np.uint64(11)).astype(float) + 0.5) / _TWO_POW_53


def std_normal(stream: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """A standard normal draw (Box-Muller on two keyed uniforms)."""
    u1 = uniform(stream + "#r", *keys, seed=seed)
    u2 = uniform(stream + "#a", *keys, seed=seed)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_int(lo, hi, u: Column) -> Column:
    """Integer uniform over lo..hi inclusive (bounds may be columns)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return (lo_c + F.floor(u * (hi_c - lo_c + F.lit(1)))).cast("long")


def uniform_real(lo, hi, u: Column) -> Column:
    """Real uniform over [lo, hi)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(lo)
    hi_c = hi if isinstance(hi, Column) else F.lit(hi)
    return lo_c + u * (hi_c - lo_c)


def clip(x: Column, lo, hi) -> Column:
    """Move a value to the nearest bound; NULL stays NULL."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def fresh_seed() -> int:
    """A seed for a run that need not repeat another; callers report it, so that the run itself can be repeated."""
    return secrets.randbits(62)


def round_half_up(x: Column, digits: int = 0) -> Column:
    """Round half away from zero for positive values, as floor(x * 10^d + 0.5)."""
    scale = 10.0 ** digits
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def categorical(u: Column, values: list, weights: list[float]) -> Column:
    """Pick one of ``values`` with the normalized ``weights`` using uniform ``u``.

    Values of weight zero are never chosen.
    """
    pairs = [(v, w) for v, w in zip(values, weights) if w > 0]
    if not pairs:
        return F.lit(None)
    total = float(sum(w for _, w in pairs))
    expr = None
    cum = 0.0
    for v, w in pairs[:-1]:
        cum += w / total
        expr = F.when(u < F.lit(cum), F.lit(v)) if expr is None else expr.when(u < F.lit(cum), F.lit(v))
    last = F.lit(pairs[-1][0])
    return last if expr is None else expr.otherwise(last)


def by_group(group: Column, mapping: dict, default: Column | None = None) -> Column:
    """Choose a column expression by the value of ``group``."""
    expr = None
    for key, value in mapping.items():
        value_c = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(group == F.lit(key), value_c) if expr is None else expr.when(group == F.lit(key), value_c)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


def poisson_cdf_bounds(mean: float, tail: float = 1e-15) -> list[float]:
    """Cumulative Poisson probabilities P(K <= k) until the tail is negligible."""
    if mean <= 0:
        return []
    p = math.exp(-mean)
    cum = p
    bounds = [cum]
    k = 0
    while cum < 1.0 - tail and k < mean + 20 * math.sqrt(mean) + 40:
        k += 1
        p *= mean / k
        cum += p
        bounds.append(cum)
    return bounds


def poisson_fixed(u: Column, mean: float) -> Column:
    """Poisson draw for a mean known when the plan is built (inverse CDF)."""
    bounds = poisson_cdf_bounds(mean)
    if not bounds:
        return F.lit(0)
    expr = None
    for k, c in enumerate(bounds):
        expr = F.when(u < F.lit(c), F.lit(k)) if expr is None else expr.when(u < F.lit(c), F.lit(k))
    return expr.otherwise(F.lit(len(bounds)))


def poisson(u: Column, mean: Column) -> Column:
    """Poisson draw for a per-row mean, in a number of steps that doesn't grow with it.

    Means below 10 use the inverse CDF, folded over k until the remaining
    probability is negligible. Larger means use transformed rejection
    (Hoermann, 1993) on numbers derived from ``u``.
    """
    lam = mean.cast("double")
    last = F.ceil(lam + F.lit(10.0) * F.sqrt(lam) + F.lit(10.0)).cast("int")
    p0 = F.exp(-lam)

    def step(acc, i):
        p = acc["p"] * lam / i
        return F.when(acc["c"] < u, F.struct(i.alias("k"), p.alias("p"), (acc["c"] + p).alias("c"))).otherwise(acc)

    small = F.aggregate(F.sequence(F.lit(1), last), F.struct(F.lit(0).alias("k"), p0.alias("p"), p0.alias("c")), step, lambda acc: acc["k"])
    return F.when(lam < 10, small).when(lam >= 10, _poisson_by_rejection(u, lam))


# A proposal is refused with a chance below 0.3, so that this many all fail about once in 10^20 draws.
_PROPOSALS = 40


def _poisson_by_rejection(u: Column, lam: Column) -> Column:
    """The first accepted proposal from a curve that encloses the Poisson probabilities of ``lam`` >= 10."""
    width = F.lit(0.931) + F.lit(2.53) * F.sqrt(lam)
    tail = F.lit(0.02483) * width - F.lit(0.059)
    height = F.lit(1.1239) + F.lit(1.1328) / (width - F.lit(3.4))

    def propose(accepted, i):
        side = uniform("poisson side", u, i) - F.lit(0.5)
        edge = F.lit(0.5) - F.abs(side)
        k = F.floor((F.lit(2.0) * tail / edge + width) * side + lam + F.lit(0.43))
        n = k.cast("double") + 1
        # Stirling's series of log k!, with n = k + 1.
        log_factorial = (n - 0.5) * F.log(n) - n + F.lit(0.5 * math.log(2 * math.pi)) + 1 / (12 * n) - 1 / (360 * n * n * n)
        bound = F.log(uniform("poisson height", u, i) * height / (tail / (edge * edge) + width))
        fits = (k >= 0) & (bound <= k * F.log(lam) - lam - log_factorial)
        return F.when(accepted.isNull() & fits, k.cast("int")).otherwise(accepted)

    found = F.aggregate(F.sequence(F.lit(1), F.lit(_PROPOSALS)), F.lit(None).cast("int"), propose)
    return F.coalesce(found, F.round(lam).cast("int"))


def normal_quantile(p: float) -> float:
    """Standard normal quantile, used to turn rates into latent thresholds."""
    return NormalDist().inv_cdf(p)
