"""Test that value formatting in Spark SQL exactly matches Python's."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa

from sheetpress.functions.printing import format_value_sql
from tests.support.awkward import DURATIONS, TIMES


def format_values_with_sql(spark, kind, values, data_type):
    df = spark.createDataFrame(pa.table({"value": values}), f"value {data_type}")
    return (
        df.selectExpr(format_value_sql(kind, "value")).toArrow().column(0).to_pylist()
    )


def test_floats_match_python_repr_at_every_magnitude(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [
            [0.0, -0.0, 1e-4, 1e7, 1e16, 1e23, 2e23, np.inf, -np.inf, np.nan],
            2.0 ** np.arange(-1074, 1024),
            -(10 ** rng.uniform(-12, 36, 30_000)),
            rng.integers(0, 2**64, 10_000, dtype=np.uint64).view(np.float64),
            [
                float(f"{digits}e{exponent}")
                for digits in range(1, 120)
                for exponent in range(-12, 30)
            ],
        ]
    ).tolist()
    assert format_values_with_sql(spark, "float", [*values, None], "double") == [
        *map(repr, values),
        None,
    ]


def test_small_floats_match_python_repr_near_powers_of_two_and_ten(spark):
    rng = np.random.default_rng(2)
    boundaries = np.append(
        2.0 ** np.arange(-1022, -10), [float(f"1e-{n}") for n in range(4, 308)]
    )
    short_mantissa_values = np.ldexp(
        rng.integers(1, 2**12, 20_000), rng.integers(-1000, -26, 20_000)
    )
    values = np.concatenate(
        [
            *(np.nextafter(boundaries, direction) for direction in (0, boundaries, 1)),
            short_mantissa_values,
            10 ** rng.uniform(-307, -4, 50_000),
            rng.uniform(-1e-4, 1e-4, 50_000),
        ]
    ).tolist()
    assert format_values_with_sql(spark, "float", values, "double") == list(
        map(repr, values)
    )


def test_datetimes_have_zero_or_six_fractional_digits(spark):
    values = [
        *TIMES,
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10, microsecond=10),
    ]
    assert format_values_with_sql(spark, "datetime", values, "timestamp_ntz") == list(
        map(str, values)
    )


def test_durations_floor_days_like_timedelta(spark):
    values = [*DURATIONS, -86_400_000_000, 2**63 - 1, -(2**63)]
    expected = [str(timedelta(microseconds=micros)) for micros in values]
    assert format_values_with_sql(spark, "duration", values, "bigint") == expected


def test_times_wrap_at_midnight(spark):
    values = [0, 48_600_000_000, 86_400_000_001, -1]
    expected = ["00:00:00", "13:30:00", "00:00:00.000001", "23:59:59.999999"]
    assert format_values_with_sql(spark, "time", values, "bigint") == expected


def test_formats_booleans_and_preserves_null(spark):
    assert format_values_with_sql(spark, "bool", [True, False, None], "boolean") == [
        "True",
        "False",
        None,
    ]
