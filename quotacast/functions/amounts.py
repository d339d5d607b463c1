"""Arithmetic over rows of monthly amounts.

The functions return SQL text for ``selectExpr`` and ``expr``. A formula over dozens of month
columns is then parsed in one call, and runs as plain generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Sums closer to zero than this are floating-point residue, such as a sale plus its reversal.
EPSILON = 1e-6
# Amounts and differences below this vanish when rounded to cents.
HALF_CENT = 0.005
# Two errors this close count as equally good.
TIE_TOLERANCE = 0.001


def double(value: float) -> str:
    """A double literal that loses no digits."""
    return f"{float(value)!r}D"


def finite_or_null(amount: str) -> str:
    """The amount, or null if it is NaN or infinite."""
    return f"if(abs({amount}) < double('inf'), {amount}, NULL)"


def finite_or_zero(amount: str) -> str:
    """The amount, or 0 if it is null, NaN or infinite."""
    return f"coalesce({finite_or_null(amount)}, 0D)"


def sum_or_zero(amount: str, where: str | None = None) -> str:
    """Aggregate: the sum over the rows that satisfy ``where``, and 0 if there are none."""
    row_filter = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){row_filter}, 0D)"


def non_negative(amount: str) -> str:
    return f"greatest({amount}, 0D)"


def positive_or_zero(amount: str) -> str:
    """The amount, or 0 if it is negative or negligible."""
    return f"if({amount} >= {EPSILON}, {amount}, 0D)"


def safe_divide(
    numerator: str, denominator: str, otherwise: str = "0D", least: float = EPSILON
) -> str:
    """The quotient, or ``otherwise`` if the denominator is smaller than ``least`` in size."""
    return f"if(abs({denominator}) >= {least}, ({numerator}) / ({denominator}), {otherwise})"


def sum_amounts(amounts: Iterable[str]) -> str:
    return "(" + " + ".join(amounts) + ")"


def mean(amounts: Sequence[str]) -> str:
    return f"({sum_amounts(amounts)} * {double(1 / len(amounts))})"


def median(amounts: Sequence[str]) -> str:
    """The middle amount; of an even number, the lower of the two in the middle."""
    return f"sort_array(array({', '.join(amounts)}))[{(len(amounts) - 1) // 2}]"


def weighted_sum(amounts: Sequence[str], weights: Iterable[float]) -> str:
    return sum_amounts(
        f"{amount} * {double(weight)}"
        for amount, weight in zip(amounts, weights, strict=True)
    )


def max_abs(amounts: Sequence[str]) -> str:
    """The largest absolute amount; null only if all are null."""
    return "greatest(NULL, " + ", ".join(f"abs({amount})" for amount in amounts) + ")"


def differences(left: Sequence[str], right: Sequence[str]) -> list[str]:
    return [f"({a} - {b})" for a, b in zip(left, right, strict=True)]


def mean_abs(amounts: Sequence[str]) -> str:
    return mean([f"abs({amount})" for amount in amounts])


def root_mean_square(amounts: Sequence[str]) -> str:
    return f"sqrt({mean([f'pow({amount}, 2)' for amount in amounts])})"


def alias_amounts(amounts: Iterable[str], names: Iterable[str]) -> list[str]:
    """Select-list entries that give each amount its column name."""
    return [
        f"{amount} AS `{name}`" for amount, name in zip(amounts, names, strict=True)
    ]
