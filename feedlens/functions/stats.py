"""Tail probabilities as JVM-side column expressions.

Spark SQL has no Student-t or normal distribution function. The regularized incomplete
beta function and the complementary error function of Apache Commons Math, which ships
with Spark, are called through ``try_reflect``. They run once per test result row, never
once per unit.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_ERF = "org.apache.commons.math3.special.Erf"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def student_t_two_sided(t: Column, dof: Column) -> Column:
    """Two-sided tail of Student's t: ``I_x(dof/2, 1/2)`` at ``x = dof / (dof + t^2)``."""
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & dof.isNotNull() & (dof > 0), _reflect(_BETA, "regularizedBeta", x, dof / 2.0, F.lit(0.5)))


def normal_two_sided(z: Column) -> Column:
    """Two-sided normal tail, ``min(1, erfc(z / sqrt(2)))``."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), _reflect(_ERF, "erfc", z / math.sqrt(2.0))))
