"""Exact interpolated quantiles without sending every distinct value to one task.

Spark's exact ``percentile`` merges a map of all distinct values in a single task. Here an
approximate quantile first brackets each target rank; one distributed pass then counts the
rows below each bracket and returns only the (few) distinct values inside the brackets,
from which the exact order statistics are read. If a bracket misses its target rank the
bracket is widened and the pass repeated, so the answer is always exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ranking import global_rank

# Brackets of a larger share of all rows are not fetched; the rows are ranked where they are instead.
MAX_BRACKET = 0.02

DEFAULT_ACCURACY = 100_000


def _targets(n: int, probs: Sequence[float]) -> list[tuple[int, int, Fraction]]:
    """Per probability: (lower rank, upper rank, fraction) of position q·(n − 1), 0-based."""
    out = []
    for q in probs:
        pos = Fraction(str(q)) * (n - 1)
        lo = pos.numerator // pos.denominator
        frac = pos - lo
        out.append((lo, lo + 1 if frac else lo, frac))
    return out


def _interpolate(a, b, frac: Fraction):
    if frac == 0:
        return a
    if isinstance(a, Decimal):
        f = Decimal(frac.numerator) / Decimal(frac.denominator)
        return a + (b - a) * f
    return float(a) + (float(b) - float(a)) * (frac.numerator / frac.denominator)


def _brackets(values: DataFrame, probs: Sequence[float], eps: float, accuracy: int):
    bracket_probs = []
    for q in probs:
        bracket_probs += [max(0.0, q - eps), min(1.0, q + eps)]
    row = values.agg(F.count(F.lit(1)).alias("n"),
                     F.percentile_approx("v", bracket_probs, accuracy).alias("b")).first()
    if not row["n"]:
        return 0, []
    return row["n"], [[row["b"][2 * i], row["b"][2 * i + 1]] for i in range(len(probs))]


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY) -> list | None:
    """Quantiles of non-null ``value`` linearly interpolated at position q·(n − 1).

    Returns one value per probability (Decimal for decimal input, else float), or None when
    there are no values. Each round is two distributed passes: one finds brackets, one
    counts the rows below each bracket and returns the distinct values inside it (about
    4·n/accuracy per probability). A bracket that misses its rank is widened fourfold in the
    next round, so only a few bracket values ever reach the driver.
    """
    values = df.select(F.col(value).alias("v")).where(F.col("v").isNotNull())
    eps = 2.0 / accuracy
    resolved: dict[int, object] = {}
    n = None
    while len(resolved) < len(probs):
        count, brackets = _brackets(values, probs, eps, accuracy)
        if not count:
            return None
        if n is None:
            n = count
        targets = _targets(n, probs)
        pending = [i for i in range(len(probs)) if i not in resolved]
        if eps > MAX_BRACKET:
            ranks = sorted({r for i in pending for r in targets[i][:2]})
            found = {r["rank"] - 1: r["v"] for r in global_rank(values, [F.col("v")]).where(F.col("rank").isin([r + 1 for r in ranks])).collect()}
            resolved |= {i: _interpolate(found[targets[i][0]], found[targets[i][1]], targets[i][2]) for i in pending}
            break
        band_key = None
        sums = []
        for i in pending:
            lo, hi = brackets[i]
            inside = F.lit(True)
            if lo is not None:
                inside = inside & (F.col("v") >= F.lit(lo))
            if hi is not None:
                inside = inside & (F.col("v") <= F.lit(hi))
            band_key = inside if band_key is None else (band_key | inside)
            below = F.lit(False) if lo is None else (F.col("v") < F.lit(lo))
            sums.append(F.sum(F.when(below, 1).otherwise(0)).alias(f"below_{i}"))
        # One pass: in-bracket values grouped by value, everything else in a single NULL group;
        # the per-group "below" sums add up to each bracket's count of smaller values.
        grouped = (values.groupBy(F.when(band_key, F.col("v")).alias("k"))
                   .agg(F.count(F.lit(1)).alias("c"), *sums).collect())
        band = sorted((r["k"], r["c"]) for r in grouped if r["k"] is not None)
        for i in pending:
            lo, hi = brackets[i]
            start = sum(r[f"below_{i}"] or 0 for r in grouped)
            seq = [(v, c) for v, c in band if (lo is None or v >= lo) and (hi is None or v <= hi)]
            r_lo, r_hi, frac = targets[i]
            picked = {}
            pos = start
            for v, c in seq:
                for r in (r_lo, r_hi):
                    if r not in picked and pos <= r < pos + c:
                        picked[r] = v
                pos += c
            if r_lo in picked and r_hi in picked:
                resolved[i] = _interpolate(picked[r_lo], picked[r_hi], frac)
        eps *= 4
    return [resolved[i] for i in range(len(probs))]


def bin_by_edges(value, edges: Sequence | None):
    """1 + number of edges strictly below ``value`` (a Column); 1 when there are no edges."""
    if not edges:
        return F.lit(1)
    total = F.lit(1)
    for e in edges:
        total = total + F.when(value > F.lit(e), 1).otherwise(0)
    return total.cast("int")


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> list | None:
    """Approximate quantiles (rank error at most n/accuracy) in one distributed pass."""
    row = df.agg(F.percentile_approx(value, list(probs), accuracy).alias("q")).first()
    return None if row["q"] is None else list(row["q"])
