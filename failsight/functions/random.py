"""Reproducible random draws as column expressions.

``F.rand(seed)`` depends on how rows are partitioned. These draws hash the
seed, the row's identity and a draw name instead, so the same inputs give
the same values on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_53 = (1 << 53) - 1


def uniform(seed: int, *parts) -> Column:
    """A value in [0, 1) determined by ``seed`` and the identity columns ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(F.lit(seed).cast("long"), *cols)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(float(1 << 53))


def choice(u: Column, values: list) -> Column:
    """Uniform choice from ``values`` using the draw ``u`` in [0, 1)."""
    idx = F.least(F.floor(u * len(values)).cast("int"), F.lit(len(values) - 1)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted_choice(u: Column, values: list, weights: list[float]) -> Column:
    """Choice from ``values`` with probabilities ``weights`` (summing to 1)."""
    out = None
    acc = 0.0
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w
        out = F.when(u < acc, F.lit(v)) if out is None else out.when(u < acc, F.lit(v))
    return out.otherwise(F.lit(values[-1])) if out is not None else F.lit(values[-1])


def ipv4(seed: int, *parts, first_octet: int | None = None) -> Column:
    """A random dotted IPv4 address drawn from ``seed`` and ``parts``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.xxhash64(F.lit(seed).cast("long"), *cols)
    octets = [h.bitwiseAND(F.lit(255 << (8 * i))) for i in range(4)]
    octets = [F.shiftrightunsigned(o, 8 * i) for i, o in enumerate(octets)]
    if first_octet is not None:
        octets[3] = F.lit(first_octet)
    else:
        octets[3] = F.pmod(octets[3], F.lit(223)) + 1
    return F.concat_ws(".", *[o.cast("string") for o in reversed(octets)])
