"""Small brute-force references used by the tests."""

from __future__ import annotations

from collections import Counter


def as_bag(rows) -> Counter:
    return Counter(tuple(_freeze(v) for v in r) for r in rows)


def _freeze(v):
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_freeze(x) for x in v)
    return v


def jaccard_parts(a: set, b: set) -> tuple[int, int]:
    return len(a & b), len(a | b)


def brute_pairs(left: dict, right: dict, p: int = 1, q: int = 2) -> set:
    """All (left_id, right_id) with shared/union >= p/q, exactly."""
    out = set()
    for i, a in left.items():
        for j, b in right.items():
            s, u = jaccard_parts(a, b)
            if s * q >= u * p and s > 0:
                out.add((i, j))
    return out
