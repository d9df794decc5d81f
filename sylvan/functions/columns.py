"""Scalar column helpers: rounding, null handling, height classes, QMD.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sylvan.settings import QMD_CONSTANT, height_class_labels


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c, digits: int = 0) -> Column:
    """Round halves to even at ``digits`` decimals, as ``rint(x * 10^d) / 10^d``.

    For whole numbers this is exactly Python's ``round``; with decimals it can
    differ in the last place next to a binary tie.
    """
    c = _col(c)
    if digits == 0:
        return F.rint(c)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clean_double(c) -> Column:
    """NaN read as NULL, so that later comparisons treat it as missing."""
    c = _col(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def zero_if_null(c) -> Column:
    """NULL and NaN read as 0."""
    return F.coalesce(clean_double(c), F.lit(0.0))


def safe_div(num, den, default=None) -> Column:
    """``num / den``, or ``default`` when the divisor is 0 or NULL."""
    num, den = _col(num), _col(den)
    out = F.when(den != 0, num / den)
    if default is not None:
        out = out.otherwise(F.lit(default))
    return out


def qmd(ba, sph) -> Column:
    """Quadratic mean diameter ``sqrt(ba / (0.0000785 * sph))``, 0 unless sph > 0."""
    ba, sph = _col(ba), _col(sph)
    return F.when(sph > 0, F.sqrt(ba / (F.lit(QMD_CONSTANT) * sph))).otherwise(F.lit(0.0))


def height_class_index(h) -> Column:
    """0 for [5,6], then k for the right-closed class (4+2k, 6+2k]; NULL outside 5..50."""
    h = _col(h)
    return (
        F.when((h >= 5) & (h <= 6), F.lit(0))
        .when((h > 6) & (h <= 50), F.ceil((h - F.lit(6.0)) / F.lit(2.0)).cast("int"))
        .cast("int")
    )


def height_class_label(idx) -> Column:
    """Label HT_lo_hi for a class index, NULL for a NULL index."""
    labels = F.array(*[F.lit(s) for s in height_class_labels()])
    idx = _col(idx)
    return F.when(idx.isNotNull(), F.element_at(labels, idx + 1))
