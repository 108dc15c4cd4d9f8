"""Exact arithmetic on money and distances, which are stored with two decimal places."""

_INTEGER_RANGES = {
    "int": "{0} > -2147483649D AND {0} < 2147483648D",
    "bigint": "{0} >= -9223372036854775808D AND {0} < 9223372036854775808D",
}


def to_hundredths(amount: str) -> str:
    """Convert an amount to integer hundredths, rounding half to even."""
    return f"bigint(rint(double({amount}) * 100))"


def round_to_decimal(amount: str) -> str:
    """An amount below 10^8 as ``decimal(10,2)``, rounded as by :func:`hundredths`."""
    return f"CAST(CAST({to_hundredths(amount)} AS DECIMAL(10, 0)) * 0.01 AS DECIMAL(10, 2))"


def exact_sum(amount: str) -> str:
    """Build an aggregate that sums scale-2 amounts as a decimal, exact up to 9 * 10^16.

    Summing 64-bit hundredths is more than twice as fast as Spark's wide decimal accumulator.
    """
    return f"(CAST(sum({to_hundredths(amount)}) AS DECIMAL(19, 0)) * 0.01)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide without rounding; null if the denominator is 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Divide and round to two decimal places, half away from zero; null if the denominator is 0.

    Uses decimal division because floating-point error can round a tie in the wrong direction.
    """
    dividend, divisor = (
        f"CAST({expr} AS DECIMAL(22, 2))" for expr in (numerator, denominator)
    )
    return f"double(round(try_divide({dividend}, {divisor}), 2))"


def percentage(part: str, total: str) -> str:
    """Compute ``part`` as a percentage of ``total``, rounding with :func:`rounded_ratio`."""
    return rounded_ratio(f"100 * ({part})", total)


def nan_to_null(number: str) -> str:
    """Cast a number to double, replacing NaN with null since it represents a missing value."""
    return f"nanvl(double({number}), double(NULL))"


def truncate_to_integer(number: str, integer_type: str) -> str:
    """Truncate a double towards zero to ``int`` or ``bigint``; null on NaN or overflow."""
    in_range = _INTEGER_RANGES[integer_type].format(number)
    return f"if({in_range}, CAST({number} AS {integer_type}), NULL)"
