"""Pre-ingestion checks on raw flight files, passed as DataFrames of text lines."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, mode

from airledger.functions.fields import is_filled, is_number, is_unfit
from airledger.functions.sql import (
    explode_records,
    asc_nulls_last,
    aliased_columns,
    text,
)
from airledger.operators.ordering import top_n_per_group
from airledger.operators.quality import aggregate_per_column
from airledger.runtime import checkpoint
from airledger.schemas import FLIGHTS, Columns, get_numeric_columns
from airledger.sources.csv import CsvLines, field_no

# Types that can be inferred for a column, from narrowest to widest.
_INFERRED_TYPES = ("empty", "integer", "decimal", "text")


def preview(
    lines: DataFrame, num_rows: int = 5, columns: Columns = FLIGHTS
) -> DataFrame:
    """Return the first ``num_rows`` data lines of each file as typed rows. Only those lines are parsed."""
    csv_lines = CsvLines.of(lines)
    return replace(
        csv_lines,
        data=top_n_per_group(
            csv_lines.data, csv_lines.file_key, asc_nulls_last("line_no"), num_rows
        ),
    ).rows(columns)


def check_type_conformance(lines: DataFrame, columns: Columns = FLIGHTS) -> DataFrame:
    """Count missing values, valid values and type violations per numeric column, with an example violation."""
    columns = get_numeric_columns(columns)
    checked = (
        CsvLines.of(lines)
        .fields(columns)
        .selectExpr(
            *(f"{is_filled(column)} AS filled_{column}" for column in columns),
            *(
                f"if({is_unfit(column, data_type)}, {column}, NULL) AS unfit_{column}"
                for column, data_type in columns.items()
            ),
        )
    )
    metrics = {
        column: {
            "declared_type": text(data_type),
            "missing_values": f"count(*) - count_if(filled_{column})",
            "valid_values": f"count_if(filled_{column}) - count(unfit_{column})",
            "violations": f"count(unfit_{column})",
            "example": f"min(unfit_{column})",
        }
        for column, data_type in columns.items()
    }
    return aggregate_per_column(checked, metrics)


def _type_index_expr(field: str) -> str:
    return (
        f"CASE WHEN NOT {is_filled(field)} THEN {_INFERRED_TYPES.index('empty')} "
        f"WHEN NOT {is_number(field)} THEN {_INFERRED_TYPES.index('text')} "
        f"WHEN contains({field}, '.') THEN {_INFERRED_TYPES.index('decimal')} ELSE {_INFERRED_TYPES.index('integer')} END"
    )


def schema_drift(lines: DataFrame, columns: Columns = FLIGHTS) -> DataFrame:
    """Report each column's position and inferred type per file, flagging drift from its most common type.

    Schema inference would produce a different schema for the flagged files.
    """
    csv_lines = CsvLines.of(lines)
    file_key = csv_lines.file_key
    widest_types = (
        csv_lines.fields(columns)
        .groupBy(*file_key)
        .agg(*aliased_columns({c: f"max({_type_index_expr(c)})" for c in columns}))
    )
    records = [
        {"column_name": text(column), "field_no": field_no(column), "kind_no": column}
        for column in columns
    ]
    type_expr = f"if(field_no IS NULL, 'absent', array({', '.join(map(text, _INFERRED_TYPES))})[coalesce(kind_no, 0)])"
    inferred_types = checkpoint(
        csv_lines.headers.join(widest_types, file_key, "left")
        .selectExpr(*file_key, explode_records(records))
        .selectExpr(*file_key, "column_name", "field_no", f"{type_expr} AS kind")
    )
    # Safe to broadcast: there is one row per declared column, regardless of file count.
    most_common_types = inferred_types.groupBy("column_name").agg(
        mode("kind", deterministic=True).alias("usual_kind")
    )
    return inferred_types.join(broadcast(most_common_types), "column_name").selectExpr(
        *inferred_types.columns, "usual_kind", "kind <> usual_kind AS drifted"
    )
