"""Parse the laboratory template: labelled values in A1:B18 and a table with a header row in C8:I50.

These functions take *sheets* (see ``sheetpress.operators.sheets``), so they work with both files
and cell tables. Labels and headers are lowercased and stripped of surrounding spaces and colons
before matching. For duplicates, the first occurrence is used. Text is never parsed into numbers or
dates.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.functions.binding import let_sql
from sheetpress.functions.cells import (
    bool_sql,
    datetime_sql,
    normalize_label_sql,
    number_sql,
)
from sheetpress.functions.grids import grid_sql
from sheetpress.functions.ranges import bounds_sql, in_range_sql
from sheetpress.layouts import DATA_RANGE, DEFAULT_SHEET, INFO_RANGE
from sheetpress.storage import reliable_checkpoint

HEADER_RANGE = replace(DATA_RANGE, max_row=DATA_RANGE.min_row)
_BODY_RANGE = replace(DATA_RANGE, min_row=DATA_RANGE.min_row + 1)
_MEASUREMENT_HEADERS = "array('sample', 'taken at', 'reading', 'unit')"


def extract_labelled_values(sheets: DataFrame, key: str) -> DataFrame:
    """Return the labelled rows of the information range; ``occurrence`` numbers duplicate labels."""
    entries_sql = f"""transform(pairs, (pair, n) -> struct(
        n + {INFO_RANGE.min_row} AS row_no, labels[n] AS label,
        {_occurrence_sql("labels", "n")} AS occurrence,
        pair[1].kind AS kind, pair[1].cell_text AS value_text))"""
    labelled_sql = _with_info_sql(f"filter({entries_sql}, entry -> entry.label != '')")
    return sheets.selectExpr(key, f"inline({labelled_sql})")


def parse_run_details() -> Column:
    """Return the information range's known fields as a typed struct, with nulls for type mismatches."""

    def field_sql(label: str) -> str:
        return f"get(pairs, int(array_position(labels, '{label}')) - 1)[1]"

    return F.expr(_with_info_sql(f"""struct(
            {field_sql("experiment")}.cell_text AS experiment,
            {field_sql("project")}.cell_text AS project,
            {field_sql("operator")}.cell_text AS operator,
            {field_sql("instrument")}.cell_text AS instrument,
            {datetime_sql(field_sql("started"))} AS started,
            {bool_sql(field_sql("approved"))} AS approved,
            {number_sql(field_sql("temperature"))} AS temperature)"""))


def catalog_experiments(workbooks: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return one row per path with the run details of its latest revision."""
    latest = workbooks.groupBy("path").agg(
        F.max(F.struct("modification_time", "workbook_id"))["workbook_id"].alias(
            "workbook_id"
        ),
        F.count("*").alias("n_openings"),
    )
    details = sheets.select("workbook_id", F.inline(F.array(parse_run_details())))
    return latest.join(details, "workbook_id", "left").select(
        *latest.columns, *details.columns[1:]
    )


def extract_values_by_header(sheets: DataFrame, key: str) -> DataFrame:
    """Unpivot the data table to one row per value, using ``column_<number>`` for blank headers."""
    col_index = f"cell.col_no - {DATA_RANGE.min_col}"
    records_sql = let_sql(
        f"""transform(filled, cell -> struct(
            cell.row_no AS row_no, cell.col_no AS col_no,
            names[{col_index}] AS header, occurrences[{col_index}] AS occurrence, cell.kind AS kind,
            cell.cell_text AS value_text, {number_sql("cell")} AS number_value))""",
        names=f"""transform({_headers_sql()}, (header, n) ->
            IF(header = '', 'column_' || (n + {DATA_RANGE.min_col}), header))""",
        occurrences=f"transform(names, (name, n) -> {_occurrence_sql('names', 'n')})",
        filled=f"""filter(cells, cell ->
            cell.kind IS NOT NULL AND {in_range_sql("cell", bounds_sql(_BODY_RANGE))})""",
    )
    return sheets.selectExpr(key, f"inline({records_sql})")


def extract_measurements(sheets: DataFrame, *keys: str) -> DataFrame:
    """Return one typed record per non-empty row of the data table, with a validation ``status``."""
    typed_rows_sql = f"""transform({grid_sql(bounds_sql(_BODY_RANGE), None)}, (line, n) ->
        IF(exists(line, item -> item.kind IS NOT NULL), struct(
            n + {_BODY_RANGE.min_row} AS row_no,
            get(line, found[0]).cell_text AS sample_name,
            {datetime_sql("get(line, found[1])")} AS taken_at,
            {number_sql("get(line, found[2])")} AS reading,
            get(line, found[3]).cell_text AS unit,
            array_contains(found, -1) AS lacks_header), NULL))"""
    records_sql = let_sql(
        f"array_compact({typed_rows_sql})",
        headers=_headers_sql(),
        found=f"transform({_MEASUREMENT_HEADERS}, name -> int(array_position(headers, name)) - 1)",
    )
    status_sql = """CASE WHEN lacks_header THEN 'missing_header' WHEN taken_at IS NULL THEN 'bad_time'
        WHEN reading IS NULL THEN 'bad_reading' ELSE 'ok' END"""
    measurements = sheets.selectExpr(*keys, f"inline({records_sql})")
    return measurements.withColumn("status", F.expr(status_sql)).drop("lacks_header")


def summarise_readings(sheets: DataFrame, key: str) -> DataFrame:
    """Compute reading statistics per instrument and unit, using an empty string if either is missing."""
    with_instrument = sheets.withColumn("details", parse_run_details()).withColumn(
        "instrument", F.expr(normalize_label_sql("details.instrument"))
    )
    readings = extract_measurements(with_instrument, key, "instrument").filter(
        "reading IS NOT NULL"
    )
    # Force 0 when all readings are equal, as merging partial aggregates introduces rounding error.
    stddev_sql = (
        "IF(min(reading) = max(reading) AND count(*) > 1, 0, stddev_samp(reading))"
    )
    return (
        readings.fillna({"unit": ""})
        .groupBy("instrument", "unit")
        .agg(
            F.count_distinct(key).alias("n_workbooks"),
            F.count("*").alias("n_readings"),
            F.avg("reading").alias("mean_reading"),
            F.expr(stddev_sql).alias("stddev_reading"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
        )
    )


def count_header_rows(workbooks: DataFrame, sheets: DataFrame) -> DataFrame:
    """Return counts, modification time range and ``popularity`` rank for each distinct header row."""
    headers = sheets.selectExpr(
        "workbook_id", f"array_join({_headers_sql()}, '|') AS headers"
    )
    variants = reliable_checkpoint(
        workbooks.filter(F.array_contains("sheet_names", DEFAULT_SHEET))
        .join(headers, "workbook_id", "left")
        .fillna({"headers": "|" * (DATA_RANGE.max_col - DATA_RANGE.min_col)})
        .groupBy("headers")
        .agg(
            F.count("*").alias("n_workbooks"),
            F.count_distinct("job_id").alias("n_jobs"),
            F.min("modification_time").alias("first_modified"),
            F.max("modification_time").alias("last_modified"),
        )
    )
    # N workbooks give fewer than sqrt(2N) distinct counts, few enough to sort and broadcast.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("n_workbooks")))
    ranks = (
        variants.groupBy("n_workbooks")
        .count()
        .select(
            "n_workbooks", (cumulative_count - F.col("count") + 1).alias("popularity")
        )
    )
    return variants.join(F.broadcast(ranks), "n_workbooks").select(
        *variants.columns, "popularity"
    )


def _with_info_sql(body: str) -> str:
    """Bind ``pairs`` (the information range's rows) and their ``labels`` in the SQL expression ``body``."""
    return let_sql(
        body,
        pairs=grid_sql(bounds_sql(INFO_RANGE), None),
        labels=f"transform(pairs, pair -> {normalize_label_sql('pair[0].cell_text')})",
    )


def _headers_sql() -> str:
    blank_headers = f"array_repeat('', {DATA_RANGE.max_col - DATA_RANGE.min_col + 1})"
    raw_headers = (
        f"coalesce(get({grid_sql(bounds_sql(HEADER_RANGE))}, 0), {blank_headers})"
    )
    return f"transform({raw_headers}, text -> {normalize_label_sql('text')})"


def _occurrence_sql(names: str, index: str) -> str:
    return f"size(filter({names}, (other, m) -> m <= {index} AND other = {names}[{index}]))"
