"""SQL expressions for arithmetic on array columns, where each array holds one series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

EMPTY_ARRAY = "CAST(array() AS array<double>)"


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, then evaluate ``body``, which can reference them by name.

    Otherwise Spark re-evaluates an expression used inside a lambda for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"get(transform(array({value}), {name} -> {body}), 0)"
    return body


def array_sum(values: str) -> str:
    """Return the sum of the elements, or 0 for an empty array."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def array_mean(values: str) -> str:
    """Return the mean of the elements, or null for an empty array."""
    return f"try_divide({array_sum(values)}, size({values}))"


def mean_square(values: str) -> str:
    """Return the mean of the squared elements, or null for an empty array."""
    return f"try_divide(aggregate({values}, 0D, (total, term) -> total + term * term), size({values}))"


def mean_centre(values: str) -> str:
    """Subtract the array's mean from each element."""
    return let(f"transform({values}, term -> term - centre)", centre=array_mean(values))


def dot(left: str, right: str) -> str:
    """Return the dot product of two arrays, truncated to the length of the shorter one."""
    return array_sum(f"zip_with({left}, {right}, (a, b) -> coalesce(a * b, 0D))")


def drop_first(values: str, count: int | str) -> str:
    """Return the array without its first ``count`` elements."""
    return f"slice({values}, {count} + 1, size({values}))"


def drop_last(values: str, count: int | str) -> str:
    """Return the array without its last ``count`` elements."""
    return f"slice({values}, 1, greatest(size({values}) - ({count}), 0))"


def differences(values: str, lag: int = 1) -> str:
    """Return the lagged differences ``values[i] - values[i - lag]``."""
    return f"transform({drop_first(values, lag)}, (later, place) -> later - {values}[place])"


def cumulative_sum(values: str) -> str:
    """Return the running total of the elements."""
    return f"aggregate({values}, {EMPTY_ARRAY}, (sums, term) -> sums || array(term + coalesce(try_element_at(sums, -1), 0D)))"


def is_constant(values: str) -> str:
    """Return whether all elements are equal, or null for an empty array."""
    return f"(array_min({values}) = array_max({values}))"


def sorted_quantile(sorted_values: str, quantile: float) -> str:
    """Return a quantile of an ascending array, linearly interpolated at position ``(n - 1) * quantile``."""
    position = f"((size({sorted_values}) - 1) * {quantile}D)"
    lower = f"get({sorted_values}, int(floor({position})))"
    upper = f"get({sorted_values}, int(ceil({position})))"
    return f"({lower} + ({position} - floor({position})) * ({upper} - {lower}))"


def median(values: str) -> str:
    """Return the median, averaging the two middle elements if the length is even; null for an empty array."""
    return let(sorted_quantile("ordered", 0.5), ordered=f"sort_array({values})")


def pad_missing_keys(
    rows: str, expected_keys: str, fields: Mapping[str, str], fill_values: Sequence[str]
) -> str:
    """Pad an array of structs with one struct for each of the ``expected_keys`` that it is missing.

    ``fields`` maps the struct's field names to types, and the first field is the key. ``fill_values`` supplies the
    remaining fields of the appended structs.
    """
    key_field = next(iter(fields))
    struct_ddl = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    fill_arrays = "".join(
        f", array_repeat({value}, size({expected_keys}) - size({rows}))"
        for value in fill_values
    )
    return f"({rows} || CAST(arrays_zip(array_except({expected_keys}, {rows}.{key_field}){fill_arrays}) AS array<struct<{struct_ddl}>>))"
