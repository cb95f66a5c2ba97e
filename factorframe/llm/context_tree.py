"""Context-tree weighting over byte sequences, as array operations on counts.

A byte is coded as eight binary decisions.  Every decision has its own binary
context tree over the preceding bytes, most recent first.  A node holds how
often the decision was 0 and 1 after its context; its Krichevsky-Trofimov
estimate is weighted against its children's by their evidence, so the
prediction mixes all context depths.

The functions take *grams*: a context of ``depth`` bytes and the byte that
follows, packed into one integer with the most recent context byte highest and
the coded byte lowest.  Sorting grams therefore groups them by context.
"""

from __future__ import annotations

import numpy as np

END = 0xFF  # never occurs in UTF-8: ends a text and fills the context before it
LOG_HALF = np.log(0.5)


def text_grams(data: bytes, depth: int) -> np.ndarray:
    """One gram for each byte of ``data`` and one for its end."""
    padded = np.frombuffer(bytes([END]) * depth + data + bytes([END]), np.uint8)
    length = len(data) + 1
    grams = padded[depth:].astype(np.int64)
    for back in range(1, depth + 1):
        grams |= padded[depth - back:depth - back + length].astype(np.int64) << (8 * (depth + 1 - back))
    return grams


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values."""
    shifted = x + 8.0
    product = x.copy()
    for step in range(1, 8):
        product *= x + step
    inverse = 1.0 / shifted
    series = inverse * (1 / 12 - inverse ** 2 * (1 / 360 - inverse ** 2 / 1260))
    return ((shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi)
            + series - np.log(product))


def log_evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to a
    sequence with these counts."""
    return (_log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0)
            - np.log(np.pi))


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For nodes with these counts and the summed log evidence of their children
    (None for leaves): own log evidence, the weight of the node's own estimate,
    and that estimate of a 1."""
    evidence = log_evidence(zeros, ones)
    estimate = (ones + 0.5) / (zeros + ones + 1.0)
    if below is None:
        return evidence, np.ones(len(evidence)), estimate
    total = np.logaddexp(LOG_HALF + evidence, LOG_HALF + below)
    return total, np.exp(LOG_HALF + evidence - total), estimate


def _groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Number of each element's group in a sorted array."""
    change = np.empty(len(sorted_keys), np.int64)
    change[:1] = 0
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=change[1:], casting="unsafe")
    return np.cumsum(change, out=change)


def mix_subtrees(grams: np.ndarray, counts: np.ndarray, depth: int, top: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of all depths from ``depth`` up to ``top``.

    ``grams`` are sorted and distinct and hold whole subtrees: every gram that
    shares its ``top`` most recent context bytes with one of them.  Returns the
    probability of a 1 at each of the eight decisions of each gram, and the
    nodes at depth ``top`` as (context and decision keys, zeros, ones, log
    evidence) columns; a decision key is the decided bits behind a leading 1.
    """
    mixed = np.empty((len(grams), 8))
    keys, sums = grams, counts.astype(np.float64)
    place = np.arange(len(grams))  # of each gram among the entries of the current depth
    below: list[np.ndarray | None] = [None] * 8
    nodes, values = [], []
    for level in range(depth, top - 1, -1):
        if level < depth:
            shorter = (keys >> 16 << 8) | (keys & 0xFF)
            upper, link = np.unique(shorter, return_inverse=True)
            sums = np.bincount(link, weights=sums, minlength=len(upper))
        else:
            upper, link = keys, None
        next_below = []
        for bit in range(8):
            node = _groups(upper >> (8 - bit))
            size = int(node[-1]) + 1 if len(node) else 0
            is_one = (upper >> (7 - bit)) & 1
            ones = np.bincount(node, weights=sums * is_one, minlength=size)
            zeros = np.bincount(node, weights=sums * (1 - is_one), minlength=size)
            gathered = None
            if link is not None:
                child_entry, child_value = below[bit]
                gathered = np.bincount(node[link[child_entry]], weights=child_value, minlength=size)
            evidence, weight, estimate = weigh(zeros, ones, gathered)
            first = np.flatnonzero(np.diff(node, prepend=-1))
            next_below.append((first, evidence))
            at = node[link[place]] if link is not None else node
            if link is None:
                mixed[:, bit] = estimate[at]
            else:
                mixed[:, bit] = weight[at] * estimate[at] + (1 - weight[at]) * mixed[:, bit]
            if level == top:
                head = upper[first]
                nodes.append((head >> 8 << 8) | (1 << bit) | ((head & 0xFF) >> (8 - bit)))
                values.append((zeros, ones, evidence))
        if link is not None:
            place = link[place]
        keys, below = upper, next_below
    return mixed, np.concatenate(nodes), np.hstack([np.vstack(v) for v in values])


def decision_keys(coded: np.ndarray) -> np.ndarray:
    """The keys of the eight decisions of each coded byte."""
    bits = np.arange(8)
    return (1 << bits) | (coded[:, None] >> (8 - bits))


def byte_log10(ones: np.ndarray, coded: np.ndarray) -> np.ndarray:
    """Log10 probability of each coded byte from its decisions' chances of a 1."""
    taken = (coded[:, None] >> (7 - np.arange(8))) & 1
    return np.log10(np.where(taken == 1, ones, 1.0 - ones)).sum(axis=1)
