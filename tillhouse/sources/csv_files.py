"""Read CSV files against a declared schema, preserving malformed lines.

Files are read as text and each line is parsed independently. This preserves the raw text for the
reject table, allows headers at any position (as in concatenated files), keeps files splittable,
and prevents an unclosed quote from consuming subsequent lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, split, trim, when
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import parse_integer
from tillhouse.schemas import ID, TEXT, build_schema

RAW_LINE_SCHEMA = build_schema(raw_line=TEXT)

# Matches a quoted CSV field (with "" as an escaped quote) or an unquoted one up to the next comma.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def split_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Split ``raw_line`` into the schema's columns, as strings, and add a ``malformed`` flag.

    Headers and blank lines are skipped. Empty fields become null and whitespace is preserved. A
    malformed line (too few or too many fields) has null in every field. Supports streaming input.
    """
    field_names = schema.fieldNames()
    line = col("raw_line")
    has_quote = line.contains('"')
    is_well_formed = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(field_names) - 1}}}\z"
    )
    string_schema = ", ".join(f"{name} string" for name in field_names)

    # Only the few lines containing quotes need the CSV parser, and only well-formed ones reach it.
    split_df = lines_df.filter(
        (trim(line) != "") & (line != ",".join(field_names))
    ).withColumns(
        {
            "plain": when(~has_quote, split(line, ",", len(field_names) + 1)),
            "quoted": when(
                has_quote & is_well_formed,
                from_csv(line, string_schema, {"escape": '"'}),
            ),
        }
    )
    field_count_matches = f"size(plain) <=> {len(field_names)}"
    field_columns = [
        expr(
            f"nullif(if({field_count_matches}, plain[{index}], quoted.{name}), '') AS {name}"
        )
        for index, name in enumerate(field_names)
    ]
    is_malformed = expr(f"NOT {field_count_matches} AND quoted IS NULL AS malformed")
    return split_df.select(*field_columns, is_malformed, *lines_df.columns)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`split_lines` and parse the schema's ID columns as integers (null if invalid)."""
    id_columns = [field.name for field in schema if field.dataType == ID]
    return split_lines(lines_df, schema).withColumns(
        {name: parse_integer(col(name)) for name in id_columns}
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a UTF-8 file or folder, including partition columns like ``batch_no=3``."""
    return spark.read.schema(RAW_LINE_SCHEMA).text(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder and parse it with :func:`parse_lines`."""
    return parse_lines(read_lines(spark, path), schema)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each data line as string fields, or as raw text in ``malformed_line`` if malformed."""
    malformed_line = when(col("malformed"), col("raw_line")).alias("malformed_line")
    return split_lines(read_lines(spark, path), schema).select(
        *schema.fieldNames(), malformed_line
    )
