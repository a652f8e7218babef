"""Machine catalogue CSV I/O. Files have a header, nine fields and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    from_csv,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from millwatch.functions.limits import any_of
from millwatch.functions.text import matches, parse_date, parse_decimal
from millwatch.schemas import MACHINE_SCHEMA, to_ddl
from millwatch.sources.files import StoragePath

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = {**_CSV_OPTIONS, "header": "true", "lineSep": "\n"}
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LIMIT_COLUMNS = [
    name for name, data_type in MACHINE_SCHEMA.items() if data_type == "double"
]


def write_machines(machines: DataFrame, path: str) -> None:
    """Export the catalogue to a directory of CSV files, overwriting any previous export."""
    StoragePath(machines.sparkSession, path).require_only("part-*.csv")
    machines.select(*MACHINE_SCHEMA).write.options(**_CSV_FILE_OPTIONS).csv(
        path, mode="overwrite"
    )


def read_machines(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue exported by :func:`write_machines`, including multiline fields.

    Empty strings are read as null and malformed records raise an error. For external files, use
    :func:`read_catalogue_lines` and :func:`validate_catalogue_lines`.
    """
    reader = spark.read.options(**_CSV_FILE_OPTIONS)
    return reader.csv(path, to_ddl(MACHINE_SCHEMA), multiLine=True, mode="FAILFAST")


def read_catalogue_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read incoming CSV files as raw lines. ``line_no`` orders them by file name and position."""
    file_name = col("_metadata.file_path").alias("file_name")
    position = struct(
        file_name,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    lines_df = spark.read.text(path)
    return lines_df.select(
        position.alias("line_no"), file_name, col("value").alias("line_text")
    )


def validate_catalogue_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed catalogue columns and a rejection ``reason``, which is null for valid lines.

    Skips empty lines and each file's first line (the header). Malformed input never raises.
    """
    line = col("line_text")
    raw_fields = col("sent")
    headers_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    data_lines_df = lines_df.filter(line != "").join(headers_df, "line_no", "left_anti")

    # Spark's CSV parser is lenient with malformed lines, so validate with a regex before parsing.
    is_well_formed = matches(
        line,
        rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(MACHINE_SCHEMA) - 1}}}",
    )
    string_schema = to_ddl(dict.fromkeys(MACHINE_SCHEMA, "string"))
    fields = from_csv(when(is_well_formed, line), string_schema, _CSV_OPTIONS)
    typed_df = data_lines_df.withColumn(
        "sent", explode_outer(array(fields))
    ).withColumns(
        {
            **{name: raw_fields[name] for name in MACHINE_SCHEMA},
            "install_date": parse_date(raw_fields["install_date"]),
            **{name: parse_decimal(raw_fields[name]) for name in _LIMIT_COLUMNS},
        }
    )
    reason = (
        when(
            raw_fields.isNull()
            & ~matches(line, rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"),
            "broken_quoting",
        )
        .when(raw_fields.isNull(), "wrong_field_count")
        .when(col("machine_id").isNull(), "no_machine_id")
        .when(
            raw_fields["install_date"].isNotNull() & col("install_date").isNull(),
            "bad_date",
        )
        .when(
            any_of(
                raw_fields[name].isNotNull() & isnull(name) for name in _LIMIT_COLUMNS
            ),
            "bad_limit",
        )
    )
    return typed_df.withColumn("reason", reason).drop("sent")
