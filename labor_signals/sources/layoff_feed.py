"""Parser for grid exports of company layoffs.

Each export is self-describing: its column IDs and choice IDs are valid only within that response.
The column metadata is therefore attached to every chunk of rows, which avoids a metadata join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labor_signals.functions.arrays import prevent_inlining, chunk_array
from labor_signals.functions.formatting import format_plain_decimal
from labor_signals.functions.parsing import (
    parse_date_prefix,
    parse_json_elements,
    parse_json,
    to_number,
)
from labor_signals.sources.payloads import (
    RECORDS_PER_CHUNK,
    JSON_FEEDS,
    select_record_columns,
    explode_in_chunks,
    parse_feed_bodies,
    mark_rejected,
)
from labor_signals.sources.tables import LAYOFFS

# Maps grid column headings to raw table column names.
GRID_HEADINGS = {
    "Company": "company",
    "Location HQ": "location_hq",
    "Industry": "industry",
    "# Laid Off": "laid_off_count",
    "%": "percentage",
    "Date": "laid_off_date",
    "Stage": "stage",
    "$ Raised (mm)": "funds_raised_m",
    "Country": "country",
    "Source": "source_url",
}

_GRID_ROW_SCHEMA = "struct<cellValuesByColumnId: map<string, string>>"
_GRID_COLUMN_SCHEMA = """struct<
    id: string, name: string, type: string, typeOptions: struct<choices: map<string, string>>>"""
_CHOICE_SCHEMA = "struct<name: string>"


def parse_layoff_events(
    payloads_df: DataFrame, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Parse the `layoffs` feed into one record per grid row, keyed by a content hash."""
    cells = {
        name: F.get("record", index)
        for index, name in enumerate(GRID_HEADINGS.values())
    }
    events_df = _parse_grid_rows(payloads_df, chunk_size).withColumns(
        {
            **cells,
            "laid_off_count": to_number(cells["laid_off_count"]).try_cast("bigint"),
            "percentage": to_number(cells["percentage"]),
            "laid_off_date": parse_date_prefix(cells["laid_off_date"]),
            "funds_raised_m": to_number(cells["funds_raised_m"]),
        }
    )
    validated_df = mark_rejected(events_df, {"missing_key": F.isnull("company")})
    return select_record_columns(
        validated_df.withColumn("layoff_id", _content_hash()), LAYOFFS.data_columns
    )


def _parse_grid_rows(payloads_df: DataFrame, chunk_size: int) -> DataFrame:
    """Return one record per grid row, as an array of cell text in `GRID_HEADINGS` order."""
    selected_columns = F.transform(
        F.lit(list(GRID_HEADINGS)),
        lambda heading: F.get(
            F.filter("columns", lambda column: column["name"] == heading), 0
        ),
    )
    parsed_rows = F.transform(
        parse_json_elements("record", _GRID_ROW_SCHEMA)["cellValuesByColumnId"],
        lambda row: F.transform("columns", lambda column: _cell_text(row, column)),
    )
    all_columns = parse_json_elements(
        "body.object.data.table.columns", _GRID_COLUMN_SCHEMA
    )
    grids_df = (
        parse_feed_bodies(payloads_df, "layoffs", _GRID_ROW_SCHEMA)
        .withColumn("columns", prevent_inlining(all_columns))
        .withColumn("columns", prevent_inlining(selected_columns))
        .withColumn("records", chunk_array(JSON_FEEDS["layoffs"].records, chunk_size))
    )
    return explode_in_chunks(grids_df, parsed_rows, chunk_size, "columns")


def _cell_text(row: Column, column: Column) -> Column:
    def get_choice_name(choice_id: Column) -> Column:
        return parse_json(column["typeOptions"]["choices"][choice_id], _CHOICE_SCHEMA)[
            "name"
        ]

    cell = row[column["id"]]
    column_type = column["type"]
    choice_names = F.transform(parse_json(cell, "array<string>"), get_choice_name)
    joined_names = F.when(
        F.exists(choice_names, F.isnotnull), F.array_join(choice_names, ", ")
    )
    choice_text = F.when(column_type == "select", get_choice_name(cell)).when(
        column_type == "multiSelect", joined_names
    )
    return choice_text.otherwise(cell)


def _content_hash() -> Column:
    """Hash the company, date, head count and percentage into an event ID.

    A revised head count or date creates a new event; a revised industry or source does not.
    """
    key_parts = (
        F.col("company"),
        F.col("laid_off_date").cast("string"),
        format_plain_decimal("laid_off_count"),
        format_plain_decimal("percentage"),
    )
    return F.md5(F.array_join(F.array(*key_parts), "_", null_replacement=""))
