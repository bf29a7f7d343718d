"""Correlation and straight-line fits as aggregate expressions, safe for constant inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.window import WindowSpec
from pyspark.sql import functions as F


def pearson_r(x: Column, y: Column, over: WindowSpec | None = None) -> Column:
    """Pearson's r over the group's rows where both are non-null; null for fewer than two rows or a constant.

    Built from population moments so a zero deviation gives null instead of an error. With ``over`` every
    moment is computed over that window, so each row carries the r of its window.
    """
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)

    def agg(c: Column) -> Column:
        return c.over(over) if over is not None else c

    sx, sy = agg(F.stddev_pop(xx)), agg(F.stddev_pop(yy))
    return F.when(
        (agg(F.count(xx)) >= 2) & (sx > 0) & (sy > 0),
        agg(F.covar_pop(xx, yy)) / (sx * sy),
    )


def least_squares(x: Column, y: Column) -> dict[str, Column]:
    """Aggregates for y = intercept + slope * x by ordinary least squares, over rows with both non-null.

    Returns n, slope, intercept and r_squared; slope and intercept are null with fewer than two points or a
    constant x, r_squared also with a constant y.
    """
    both = x.isNotNull() & y.isNotNull()
    xx, yy = F.when(both, x), F.when(both, y)
    n = F.count(xx)
    var_x, var_y, cov = F.var_pop(xx), F.var_pop(yy), F.covar_pop(xx, yy)
    ok = (n >= 2) & (var_x > 0)
    slope = F.when(ok, cov / var_x)
    intercept = F.when(ok, F.avg(yy) - cov / var_x * F.avg(xx))
    r2 = F.when(ok & (var_y > 0), cov * cov / (var_x * var_y))
    return {"n": n, "slope": slope, "intercept": intercept, "r_squared": r2}
