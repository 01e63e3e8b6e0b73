"""Tail probabilities of test statistics."""

from __future__ import annotations

import math

from brisa.session import ship_with_tasks

ship_with_tasks(__name__)


def chi_squared_tail(value: float, freedom: int) -> float:
    """Probability that a chi-squared variable with ``freedom`` degrees exceeds ``value``."""
    a, x = freedom / 2, value / 2
    if x <= 0:
        return 1.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:  # power series of the lower part
        term = total = 1 / a
        n = a
        while term > total * 1e-17:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - front * total)
    # Continued fraction of the upper part.
    tiny = 1e-300
    b = x + 1 - a
    c, d = 1 / tiny, 1 / b
    result = d
    for i in range(1, 100_000):
        step = -i * (i - a)
        b += 2
        d = step * d + b
        c = b + step / c
        d = 1 / (d if abs(d) > tiny else tiny)
        c = c if abs(c) > tiny else tiny
        result *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return front * result
