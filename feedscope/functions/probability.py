"""Tail probabilities and quantiles.

Functions evaluated once per test call the Commons Math library bundled with Spark. The normal
quantile is evaluated once per user, so it uses native expressions that support Spark codegen.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles start to lose precision below this, so smaller probabilities are reported as 0.
SMALLEST_PROBABILITY = 1e-300

_LARGE_DOF_THRESHOLD = 10_000

# Numerator and denominator coefficients of Wichura's (1988) three rational approximations to the
# normal quantile, highest degree first.
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301227,
        33430.57558358813,
        67265.7709270087,
        45921.95393154987,
        13731.69376550946,
        1971.5909503065513,
        133.14166789178438,
        3.3871328727963665,
    ),
    (
        5226.495278852854,
        28729.085735721943,
        39307.89580009271,
        21213.794301586597,
        5394.196021424751,
        687.1870074920579,
        42.31333070160091,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        0.0007745450142783414,
        0.022723844989269184,
        0.2417807251774506,
        1.2704582524523684,
        3.6478483247632045,
        5.769497221460691,
        4.630337846156546,
        1.4234371107496835,
    ),
    (
        1.0507500716444169e-09,
        0.0005475938084995345,
        0.015198666563616457,
        0.14810397642748008,
        0.6897673349851,
        1.6763848301838038,
        2.053191626637759,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.0103343992922881e-07,
        2.7115555687434876e-05,
        0.0012426609473880784,
        0.026532189526576124,
        0.29656057182850487,
        1.7848265399172913,
        5.463784911164114,
        6.657904643501103,
    ),
    (
        2.0442631033899397e-15,
        1.421511758316446e-07,
        1.8463183175100548e-05,
        0.0007868691311456133,
        0.014875361290850615,
        0.1369298809227358,
        0.599832206555888,
        1.0,
    ),
)


def student_two_sided(t: Column, dof: Column) -> Column:
    """Return P(|T| > |t|) for Student's t-distribution with `dof` degrees of freedom.

    The incomplete beta function loses precision as the sample size grows, so large samples use
    Hill's (1970) transformation to a normal deviate, which is accurate to double precision there.
    """
    y = (dof - 0.5) * F.log1p(t * t / dof)
    b = 48 * (dof - 0.5) * (dof - 0.5)
    z = F.sqrt(y) * (1 + (y + 3 - (((0.4 * y + 3.3) * y + 24) * y + 85.5) / b) / b)
    beta = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(dof > _LARGE_DOF_THRESHOLD, normal_two_sided(z)).otherwise(beta)


def normal_two_sided(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability at `z`, capped at 1."""
    return _call_special_function(
        "Erf", "erfc", F.when(z < 0, 0.0).otherwise(z) / math.sqrt(2)
    )


def normal_quantile(probability: Column) -> Column:
    """Evaluate the inverse CDF of the standard normal distribution."""
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    tail = F.when(r <= 5, _evaluate_rational(_TAIL_COEFFICIENTS, r - 1.6))
    tail = F.signum(offset) * tail.otherwise(
        _evaluate_rational(_FAR_TAIL_COEFFICIENTS, r - 5)
    )
    central = offset * _evaluate_rational(
        _CENTRAL_COEFFICIENTS, 0.425**2 - offset * offset
    )
    return F.when(F.abs(offset) <= 0.425, central).otherwise(tail)


def normal_density(z: Column) -> Column:
    """Evaluate the standard normal PDF at `z`."""
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def log_beta(a: Column, b: Column) -> Column:
    """Return the natural logarithm of the beta function."""
    return _call_special_function("Beta", "logBeta", a, b)


def flush_to_zero(probability: Column) -> Column:
    """Replace probabilities too small to represent accurately with 0."""
    return F.when(probability < SMALLEST_PROBABILITY, 0.0).otherwise(probability)


def _evaluate_rational(polynomials: Sequence[Sequence[float]], x: Column) -> Column:
    numerator, denominator = (
        reduce(lambda acc, coeff: acc * x + coeff, coeffs) for coeffs in polynomials
    )
    return numerator / denominator


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    """Call a static Commons Math special function by reflection. Null arguments return null."""
    class_name = f"org.apache.commons.math3.special.{class_name}"
    doubles = (argument.cast("double") for argument in arguments)
    return F.try_reflect(F.lit(class_name), F.lit(method), *doubles).cast("double")
