"""Improved consistent weighted sampling (Ioffe 2010).

The probability that two weighted sets produce the same sample equals their weighted Jaccard
similarity: the sum of element-wise minimum weights divided by the sum of element-wise maximums.
"""

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rowcast.llm.batches import splitmix64

_POOL_BITS = 20
_FEATURES_PER_STEP = 512


def draw_samples(
    features: np.ndarray, weights: np.ndarray, n_samples: int, seed: int
) -> np.ndarray:
    """Draw `n_samples` independent samples from a weighted set of random 63-bit feature ids.

    For each sample, a feature of weight w gets r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1). With
    t = floor(ln(w) / r + b), the feature that minimises ln(c) - r * (t - b + 1) is selected, and
    the sample is a hash of that feature and its t.
    """
    columns = np.arange(n_samples)
    min_scores = np.full(n_samples, np.inf, np.float32)
    selected = np.zeros(n_samples, np.int64)
    selected_t = np.zeros(n_samples, np.int64)
    log_weights = np.log(weights, dtype=np.float32)[:, np.newaxis]
    for start in range(0, len(features), _FEATURES_PER_STEP):
        chunk = slice(start, start + _FEATURES_PER_STEP)
        r, log_c, b = (
            pool[features[chunk] >> (pool_idx * _POOL_BITS) & ((1 << _POOL_BITS) - 1)]
            for pool_idx, pool in enumerate(_build_random_pools(n_samples, seed))
        )
        t = np.floor(log_weights[chunk] / r + b)
        scores = log_c - r * (t - b + 1)
        best = scores.argmin(axis=0)
        improved = scores[best, columns] < min_scores
        min_scores[improved] = scores[best, columns][improved]
        selected[improved], selected_t[improved] = (
            features[chunk][best[improved]],
            t[best, columns][improved],
        )
    return splitmix64(selected.view(np.uint64) + splitmix64(selected_t.view(np.uint64)))


def weighted_jaccard(
    features_a: np.ndarray,
    weights_a: np.ndarray,
    features_b: np.ndarray,
    weights_b: np.ndarray,
) -> float:
    """Compute the exact weighted Jaccard similarity of two non-empty sets with sorted features."""
    indices = np.minimum(np.searchsorted(features_b, features_a), len(features_b) - 1)
    min_weights = np.minimum(weights_a, weights_b[indices])[
        features_b[indices] == features_a
    ]
    overlap = min_weights.sum(dtype=np.float64)
    return overlap / (
        weights_a.sum(dtype=np.float64) + weights_b.sum(dtype=np.float64) - overlap
    )


@lru_cache(maxsize=1)
def _build_random_pools(n_samples: int, seed: int) -> list[np.ndarray]:
    """Precompute pools of r, ln(c) and b, each indexed by a separate bit range of a feature id."""
    rng = np.random.default_rng(seed)
    size = (1 << _POOL_BITS) + n_samples - 1
    pools = (rng.gamma(2, size=size), np.log(rng.gamma(2, size=size)), rng.random(size))
    return [sliding_window_view(pool.astype(np.float32), n_samples) for pool in pools]
