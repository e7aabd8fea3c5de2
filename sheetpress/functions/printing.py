"""Build SQL expressions that format values for output documents, matching Python's ``str``.

A plain cast is not enough: it produces ``1.23456789E7``, ``true`` and ``03:04:05.12`` where the
documents need ``12345678.9``, ``True`` and ``03:04:05.120000``.
"""

from __future__ import annotations

from sheetpress.functions.binding import let_sql
from sheetpress.functions.times import EPOCH, MICROS_PER_DAY


def format_value_sql(value_type: str, value: str) -> str:
    """Build SQL that formats a value of the given type as a string. Nulls stay null."""
    formatters = {
        "float": _format_float_sql,
        "bool": _format_bool_sql,
        "datetime": _format_timestamp_sql,
        "time": _format_time_sql,
        "duration": _format_duration_sql,
    }
    return (
        formatters[value_type](value)
        if value_type in formatters
        else f"string({value})"
    )


def _format_bool_sql(value: str) -> str:
    return f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"


def _format_timestamp_sql(time: str) -> str:
    """Format a timestamp, padding fractional seconds to six digits.

    If there is no fraction, the ``|`` sentinel is not truncated and is removed with the padding.
    """
    return f"replace(left(string({time}) || '000000|', 26), '000000|')"


def _format_time_sql(micros: str) -> str:
    time = f"timestampadd(MICROSECOND, pmod({micros}, {MICROS_PER_DAY}), {EPOCH})"
    return f"substr({_format_timestamp_sql(time)}, 12)"


def _format_duration_sql(micros: str) -> str:
    return let_sql(
        f"""CASE abs(n_days) WHEN 0 THEN '' WHEN 1 THEN n_days || ' day, '
            ELSE n_days || ' days, ' END || regexp_replace({_format_time_sql("span")}, '^0', '')""",
        span=micros,
        n_days=f"span DIV {MICROS_PER_DAY} - IF(span % {MICROS_PER_DAY} < 0, 1, 0)",
    )


def _format_float_sql(x: str) -> str:
    """Format a double to match Python's ``repr``.

    The JVM produces the same digits as Python between 1e-4 and 1e16, for smaller normal numbers
    except powers of two (whose adjacent doubles are unevenly spaced), and for any normal number it
    prints with at most 15 digits. In those cases only the notation is converted."""
    is_power_of_two = f"abs({x}) = power(2, rint(log2(abs({x}))))"
    return rf"""CASE
        WHEN abs({x}) >= 1e-3 AND abs({x}) < 1e7 OR {x} = 0 THEN string({x})
        WHEN abs({x}) >= 1e-4 AND abs({x}) < 1e16
            THEN regexp_replace(string(CAST({x} AS decimal(38, 21))), r'(?<!\.)0+$', '')
        WHEN abs({x}) > 1e-307 AND abs({x}) < 1e-4 AND NOT {is_power_of_two}
            THEN replace(replace(string({x}), '.0E', 'E'), 'E-', IF(abs({x}) < 1e-9, 'e-', 'e-0'))
        WHEN isnan({x}) THEN 'nan'
        WHEN abs({x}) = double('inf') THEN IF({x} < 0, '-inf', 'inf')
        WHEN abs({x}) > 1e-307 AND length(string({x})) <= length('1.23456789012345E16')
            THEN regexp_replace(
                replace(replace(replace(string({x}), '.0E', 'E'), 'E-', 'e-'), 'E', 'e+'),
                r'-(\d)$', '-0$1')
        WHEN {x} IS NOT NULL THEN IF({x} < 0, '-', '') || {_shortest_repr_sql(f"abs({x})")}
    END"""


def _shortest_repr_sql(x: str) -> str:
    """Format a positive double with the fewest digits that round-trip and a signed exponent.

    Before Java 19 the JVM may print extra digits, or an incorrect last digit for large integers.
    Integers are therefore expanded exactly from two 62-bit halves. The leading 18 digits are then
    rounded to 15, 16 and 17 digits until the result round-trips. At 16 digits, rounding up is also
    tried because some powers of two require it. Only subnormal numbers have low enough precision
    that fewer than 15 digits must be tried.
    """

    def round_sql(unit: int | str, round_up: bool = False) -> str:
        return f"(digits + {unit} DIV {1 if round_up else 2}) DIV {unit} * {unit}"

    def round_trips_sql(candidate: str) -> str:
        return f"double(concat(string({candidate}), 'e', string(exponent - 17))) = magnitude"

    radix = 2**62
    exact_integer = f"""CAST(bigint(magnitude / {radix}D) AS decimal(17, 0)) * {radix}BD
        + bigint(magnitude % {radix}D)"""
    subnormal_units = ", ".join(f"{10**n}L" for n in range(17, 3, -1))
    subnormal_digits = f"""get(filter(transform(array({subnormal_units}), unit -> {round_sql("unit")}),
        candidate -> {round_trips_sql("candidate")}), 0)"""
    candidates = (round_sql(1000), round_sql(100), round_sql(100, round_up=True))
    cases = " ".join(
        f"WHEN {round_trips_sql(candidate)} THEN {candidate}"
        for candidate in candidates
    )
    normal_digits = f"CASE {cases} ELSE {round_sql(10)} END"
    return let_sql(
        """concat(rtrim('.', rtrim('0', overlay(fewest PLACING '.' FROM 2 FOR 0))),
            IF(shown < 0, 'e-', 'e+'), IF(abs(shown) < 10, '0', ''), string(abs(shown)))""",
        magnitude=x,
        spelt=f"IF(magnitude >= 1D AND magnitude < 1e35, string({exact_integer}), string(magnitude))",
        digits="bigint(rpad(replace(substring_index(spelt, 'E', 1), '.'), 18, '0'))",
        exponent="IF(spelt LIKE '%E%', int(substring_index(spelt, 'E', -1)), length(spelt) - 1)",
        fewest=f"string(coalesce(IF(magnitude < 1e-307, {subnormal_digits}, NULL), {normal_digits}))",
        shown="exponent + length(fewest) - 18",
    )
