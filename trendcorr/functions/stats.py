"""Pearson's r from exact sums, as an aggregate or over a window frame.

Spark's ``corr`` raises ``DIVIDE_BY_ZERO`` under ANSI mode when one series is
constant, and a tracker's first weeks often are.  Here the coefficient is
built from running sums of integer inputs held as ``DECIMAL(38,0)``, so the
centred sums ``n*sum(xy) - sum(x)*sum(y)`` are exact: zero variance is detected
exactly and yields NULL, never an error.  The same expression works in
``groupBy().agg`` and with ``.over(window)`` (the expanding frame runs in
linear time after the sort).
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: Column | str, y: Column | str, window: WindowSpec | None = None) -> Column:
    """Pearson's r of integer columns ``x`` and ``y``.

    Pairs where either side is NULL are ignored.  The result is NULL with
    fewer than two pairs or when either side has zero variance; otherwise it
    lies in [-1, 1].
    """
    xc, yc = _as_col(x), _as_col(y)
    both = xc.isNotNull() & yc.isNotNull()
    xd = F.when(both, xc.cast(_EXACT))
    yd = F.when(both, yc.cast(_EXACT))

    def total(e: Column) -> Column:
        agg = F.sum(e)
        return agg.over(window) if window is not None else agg

    n = total(F.when(both, F.lit(1).cast(_EXACT)))
    sx, sy = total(xd), total(yd)
    sxx, syy, sxy = total(xd * xd), total(yd * yd), total(xd * yd)
    return pearson_from_sums(n, sx, sy, sxx, syy, sxy)


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxx: Column,
                      syy: Column, sxy: Column) -> Column:
    """r from the count and the five sums of two integer series."""
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    r = cov.cast("double") / (F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double")))
    defined = (n >= 2) & (vx > 0) & (vy > 0)
    # Rounding can leave |r| a hair above 1; clamp, keeping NULL as NULL.
    return F.when(defined, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _minor(a: Column, b: Column, c: Column, d: Column) -> Column:
    """a * b - c * d: exact while it fits 38 digits, else in double precision."""
    exact = F.try_subtract(F.try_multiply(a, b), F.try_multiply(c, d)).cast("double")
    return F.coalesce(exact, a.cast("double") * b.cast("double") - c.cast("double") * d.cast("double"))


def is_line(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Whether r is exactly 1 or -1, or undefined as a series is constant, told from whole sums."""
    cov = (n * sxy - sx * sy).cast(_EXACT)
    return _minor((n * sxx - sx * sx).cast(_EXACT), (n * syy - sy * sy).cast(_EXACT), cov, cov) <= 0


def partial_correlation(x: Column | str, y: Column | str, given: Column | str) -> Column:
    """Aggregate: r of integer columns ``x`` and ``y`` with ``given`` held constant; rows without NULLs are expected.

    NULL with fewer than three rows, when a column is constant, or when ``x`` or ``y`` is a linear function of
    ``given``.  These cases are told exactly, as the centred sums are whole numbers.
    """
    cols = [_as_col(c).cast(_EXACT) for c in (x, y, given)]
    n = F.count("*").cast(_EXACT)
    sums = [F.sum(c) for c in cols]

    def centred(i: int, j: int) -> Column:
        return (n * F.sum(cols[i] * cols[j]) - sums[i] * sums[j]).cast(_EXACT)

    xx, yy, gg, xy, xg, yg = (centred(i, j) for i, j in ((0, 0), (1, 1), (2, 2), (0, 1), (0, 2), (1, 2)))
    left_x, left_y = _minor(xx, gg, xg, xg), _minor(yy, gg, yg, yg)
    r = _minor(xy, gg, xg, yg) / (F.sqrt(left_x) * F.sqrt(left_y))
    return F.when((n >= 3) & (left_x > 0) & (left_y > 0), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def round_coefficient(c: Column | str, places: int = 3) -> Column:
    """Round half to even in decimal (0.0625 gives 0.062); NULL stays NULL."""
    v = _as_col(c)
    # Go through DECIMAL so the tie is decided on the decimal digits.
    return F.bround(v.cast("decimal(38,18)"), places).cast("double")
