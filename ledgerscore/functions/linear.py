"""SQL text for the model's linear algebra.

A model stage column is a sum of a few dozen products of a column and a
number.  Writing each as one SQL expression parsed once by Spark keeps plan
building to one call per column, however many terms the model has.
Numbers are written as DOUBLE literals (``...D``) so arithmetic stays in
double precision, never DECIMAL.
"""

from __future__ import annotations

import math


def double_literal(value: float) -> str:
    """A SQL DOUBLE literal for ``value`` (exact round trip)."""
    v = float(value)
    if math.isnan(v):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(v):
        return "CAST('Infinity' AS DOUBLE)" if v > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scaled_sql(column: str, mean: float, scale: float) -> str:
    """(column - mean) / scale."""
    return f"(({quote(column)} - {double_literal(mean)}) / {double_literal(scale)})"


def centred_dot_sql(columns: list[str], centres: list[float], weights: list[float]) -> str:
    """sum_i (column_i - centre_i) * weight_i."""
    terms = [
        f"(({quote(c)} - {double_literal(m)}) * {double_literal(w)})" for c, m, w in zip(columns, centres, weights)
    ]
    return " + ".join(terms) if terms else "(0.0D)"


def squared_distance_sql(columns: list[str], center: list[float]) -> str:
    """sum_c (column_c - center_c)^2."""
    terms = [f"(({quote(c)} - {double_literal(v)}) * ({quote(c)} - {double_literal(v)}))" for c, v in zip(columns, center)]
    return " + ".join(terms) if terms else "(0.0D)"


def argmin_sql(columns: list[str], labels: list[int]) -> str:
    """Label of the least column; ties go to the earliest label in ``labels``."""
    if len(columns) == 1:
        return f"CAST({labels[0]} AS INT)"
    best = f"least({', '.join(quote(c) for c in columns)})"
    cases = " ".join(f"WHEN {quote(c)} = {best} THEN {k}" for c, k in zip(columns, labels))
    return f"CAST(CASE {cases} END AS INT)"


def discriminant_sql(columns: list[str], center: list[float]) -> str:
    """|center|^2 - 2 * column . center.

    Differs from the squared distance only by |column|^2, which is the same
    for every centre, so it picks the same nearest centre.  It is linear in the
    vector, so outlying vectors (|p| ~ 1e31) do not bury the centres' small
    differences under the rounding of a 1e62 sum of squares.
    """
    constant = sum(float(v) * float(v) for v in center)
    terms = [f"({quote(c)} * {double_literal(-2.0 * float(v))})" for c, v in zip(columns, center)]
    return " + ".join([double_literal(constant), *terms])
