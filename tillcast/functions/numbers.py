"""SQL expressions for exact money arithmetic, rounding, and sums with explicit null handling."""

from tillcast.columns import MONEY


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents, for exact sums and products that are much faster than with decimals."""
    return f"bigint({amount} * 100)"


def from_cents(cents: str) -> str:
    """Convert integer cents to the money type."""
    return as_money(f"CAST({cents} AS decimal(18,0)) * 0.01")


def as_money(amount: str) -> str:
    """Cast a number to the money type, rounding half up to the cent."""
    return f"CAST({amount} AS {MONEY})"


def round_to_bigint(value: str) -> str:
    """Round a double half to even and cast it to bigint; null if it is not finite or overflows."""
    return f"try_cast(rint({value}) AS bigint)"


def rounded_quotient(total: str, divisor: str) -> str:
    """Divide a total by a small count using exact decimals and round half to even; null if the count is 0."""
    return f"bigint(bround(try_divide(CAST({total} AS decimal(21,2)), CAST({divisor} AS decimal(4,0)))))"


def clip_negative(value: str) -> str:
    """Replace negative values with 0, preserving nulls."""
    return f"IF({value} < 0, 0, {value})"


def strict_sum(column: str) -> str:
    """Return an aggregate sum that is null if any input is null."""
    return f"IF(count({column}) = count(1), sum({column}), NULL)"


def lenient_sum(column: str) -> str:
    """Return an aggregate sum that ignores nulls and is 0 if there are no non-null inputs."""
    return f"coalesce(sum({column}), 0)"
