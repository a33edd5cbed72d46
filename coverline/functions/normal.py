"""The standard normal quantile function (inverse CDF), which has no Spark built-in."""

from __future__ import annotations

from collections.abc import Sequence

from coverline.functions.sql import literal

# Numerator and denominator coefficients, lowest power first, of the three rational approximations in
# Wichura (1988), "Algorithm AS 241: The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666,
        133.14166789178438,
        1971.5909503065514,
        13731.693765509461,
        45921.953931549871,
        67265.770927008701,
        33430.575583588128,
        2509.0809287301227,
    ),
    (
        1.0,
        42.313330701600911,
        687.18700749205791,
        5394.1960214247511,
        21213.794301586596,
        39307.895800092711,
        28729.085735721943,
        5226.4952788528546,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.4234371107496836,
        4.6303378461565453,
        5.7694972214606914,
        3.6478483247632046,
        1.2704582524523684,
        0.24178072517745061,
        0.022723844989269185,
        7.7454501427834141e-4,
    ),
    (
        1.0,
        2.0531916266377588,
        1.6763848301838038,
        0.68976733498510000,
        0.14810397642748007,
        0.015198666563616457,
        5.4759380849953449e-4,
        1.0507500716444168e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011038,
        5.4637849111641144,
        1.7848265399172913,
        0.29656057182850489,
        0.026532189526576123,
        1.2426609473880784e-3,
        2.7115555687434876e-5,
        2.0103343992922881e-7,
    ),
    (
        1.0,
        0.59983220655588794,
        0.13692988092273581,
        0.014875361290850615,
        7.8686913114561326e-4,
        1.8463183175100547e-5,
        1.4215117583164459e-7,
        2.0442631033899398e-15,
    ),
)


def normal_quantile(probability: str) -> str:
    """Compute the standard normal quantile of ``probability``, accurate to about 16 digits."""
    offset = f"({probability} - 0.5D)"
    tail_distance = f"sqrt(-ln(least({probability}, 1D - {probability})))"
    return f"""CASE
        WHEN abs({offset}) <= 0.425D THEN {offset} * {_evaluate_rational(_CENTRAL_COEFFICIENTS, f"(0.180625D - {offset} * {offset})")}
        WHEN {tail_distance} <= 5 THEN signum({offset}) * {_evaluate_rational(_TAIL_COEFFICIENTS, f"({tail_distance} - 1.6D)")}
        ELSE signum({offset}) * {_evaluate_rational(_FAR_TAIL_COEFFICIENTS, f"({tail_distance} - 5D)")} END"""


def _evaluate_rational(
    coefficients: tuple[Sequence[float], Sequence[float]], x: str
) -> str:
    numerator, denominator = coefficients
    return f"({_evaluate_polynomial(numerator, x)} / {_evaluate_polynomial(denominator, x)})"


def _evaluate_polynomial(coefficients: Sequence[float], x: str) -> str:
    constant, *higher_order = coefficients
    return (
        f"({literal(constant)} + {x} * {_evaluate_polynomial(higher_order, x)})"
        if higher_order
        else literal(constant)
    )
