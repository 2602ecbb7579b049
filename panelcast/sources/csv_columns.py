"""Read selected columns from CSV files, inferring each column's type from all of its values.

Spark's built-in reader applies one header to all files and matches columns by position. This reader
uses each file's own header, supports multiline quoted fields, and never fails on malformed input.

Small files stored one per row are parsed in place. Files in a folder may be of any size and are
read in splits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import csv_fields, split_csv_records, matches
from panelcast.operators.ordering import running_totals
from panelcast.sources.csv_splits import read_records
from panelcast.sources.delimited import filter_accepted, filter_rejected
from panelcast.sources.folders import materialize
from panelcast.sources.lines import BYTE_ORDER_MARK

NULL_VALUES = ("", "n/a")

# Types from narrowest to widest, each mapped to its value regex and its column in ``cells()``.
# Eighteen digits always fit a BIGINT.
_TYPES = {
    "bigint": ("-?[0-9]{1,18}", "long_value"),
    "double": (r"-?[0-9]{1,18}(?:\.[0-9]++)?", "double_value"),
    "string": ("(?s:.*+)", "text_value"),
}
_RECORD_KEY = ("file_id", "record_no")


@dataclass(frozen=True)
class CsvColumns:
    """Parsed CSV records and the inferred ``types`` of the selected columns."""

    records: DataFrame
    types: dict[str, str]

    def table(self) -> DataFrame:
        """Return valid records with ``file_id``, ``record_no`` and the typed selected columns."""
        typed_columns = (
            F.col("values")[index].cast(data_type).alias(name)
            for index, (name, data_type) in enumerate(self.types.items())
        )
        return filter_accepted(self.records).select(*_RECORD_KEY, *typed_columns)

    def cells(self) -> DataFrame:
        """Unpivot to one row per valid record and ``column_name``, with a fixed output schema.

        Each value is stored in ``long_value``, ``double_value`` or ``text_value``, depending on
        its ``inferred_type``.
        """
        cells = F.arrays_zip(
            F.lit(list(self.types)).alias("column_name"),
            F.lit(list(self.types.values())).alias("inferred_type"),
            F.col("values").alias("text"),
        )
        typed_columns = (
            F.when(F.col("inferred_type") == data_type, F.col("text"))
            .cast(data_type)
            .alias(column)
            for data_type, (_, column) in _TYPES.items()
        )
        return (
            filter_accepted(self.records)
            .select(*_RECORD_KEY, F.inline(cells))
            .select(*_RECORD_KEY, "column_name", "inferred_type", *typed_columns)
        )

    def rejections(self) -> DataFrame:
        """Return each rejected record's ``text``, ``reason`` and 1-based file position (``place``).

        The reason is ``header`` for every record of a file with a malformed header, otherwise
        ``quoting`` or ``field_count``. A record with an unclosed quote spans the rest of its file.
        """
        return filter_rejected(self.records).select(
            "file_id", "place", "reason", "text"
        )


def read_csv_columns(
    files: DataFrame, names: Sequence[str], null_values: Sequence[str] = NULL_VALUES
) -> CsvColumns:
    """Read the columns in ``names`` from a DataFrame of files with ``file_id`` and ``body``.

    The first record of a file is its header. Subsequent records are valid if they are well formed
    and match the header's field count; ``record_no`` numbers them from 1. Nothing is trimmed, and
    matching is case-sensitive. A value is null if it is in ``null_values`` or its column does not
    appear exactly once in the header. A null body is treated as an empty file.

    A column is inferred as ``bigint`` if all its values are integers, ``double`` if they are plain
    decimals, and ``string`` otherwise. Columns with no non-null values default to ``string``.
    """
    _require_distinct(names)
    return _build_csv_columns(_parse_bodies(files, names, null_values), names)


def scan_csv_columns(
    spark: SparkSession,
    folder: str,
    names: Sequence[str],
    null_values: Sequence[str] = NULL_VALUES,
) -> CsvColumns:
    """Like ``read_csv_columns``, but read files of any size from a folder, using paths as IDs.

    After an unclosed quote, the rest of the file is rejected line by line.
    """
    _require_distinct(names)
    return _build_csv_columns(
        _parse_records(read_records(spark, folder), names, null_values), names
    )


def _require_distinct(names: Sequence[str]) -> None:
    if not names or len(set(names)) < len(names):
        raise ValueError("Name at least one column, and each only once")


def _build_csv_columns(records: DataFrame, names: Sequence[str]) -> CsvColumns:
    records = materialize(records)
    return CsvColumns(records, _infer_types(filter_accepted(records), names))


def _parse_bodies(
    files: DataFrame, names: Sequence[str], null_values: Sequence[str]
) -> DataFrame:
    """Parse file bodies into one row per record without a shuffle, dropping valid headers."""
    header, record = F.col("header"), F.col("record")

    def parse_record(text: Column, index: Column) -> Column:
        fields = csv_fields(text).alias("fields")
        return F.struct((index + 1).alias("place"), text.alias("text"), fields)

    def is_valid(record: Column) -> Column:
        return (record["place"] > 1) & _rejection_reason(record["fields"]).isNull()

    text = F.regexp_replace("body", rf"\A{BYTE_ORDER_MARK}", "")
    valid_first = F.concat(
        F.filter("records", is_valid), F.filter("records", lambda r: ~is_valid(r))
    )
    # Use a generator (explode) so Spark does not re-parse the file at each use of the records.
    return (
        files.select(
            "file_id",
            F.explode(F.array(F.transform(split_csv_records(text), parse_record))),
        )
        .toDF("file_id", "records")
        .withColumn("header", F.get("records", 0)["fields"])
        .withColumn("positions", _header_positions(names))
        .select(
            "file_id",
            header,
            "positions",
            F.posexplode(valid_first).alias("index", "record"),
        )
        .where((record["place"] > 1) | header.isNull())
        .select(
            "file_id",
            record["place"].cast("bigint").alias("place"),
            F.when(is_valid(record), F.col("index") + 1)
            .cast("bigint")
            .alias("record_no"),
            *_parse_result_columns(record["text"], record["fields"], null_values),
        )
    )


def _parse_records(
    raw_records: DataFrame, names: Sequence[str], null_values: Sequence[str]
) -> DataFrame:
    """Parse ``read_records`` output like ``_parse_bodies``, numbering records block by block."""
    fields = F.when(F.col("is_closed"), csv_fields(F.col("text")))
    records = materialize(raw_records.withColumn("fields", fields))
    headers = records.groupBy("file_id").agg(
        F.min_by("fields", "line_no").alias("header")
    )
    headers = materialize(headers.withColumn("positions", _header_positions(names)))
    validated = records.join(headers, "file_id").select(
        "file_id",
        "line_no",
        F.lit(1).alias("all"),
        _rejection_reason(F.col("fields")).isNull().cast("int").alias("good"),
        *_parse_result_columns(F.col("text"), F.col("fields"), null_values),
    )
    # A valid header counts as a valid record, so the data records are numbered from 1.
    record_no = F.when(F.col("reason").isNull(), F.col("good_before")).alias(
        "record_no"
    )
    position = (F.col("all_before") + 1).alias("place")
    return (
        running_totals(validated, ["file_id"], "line_no", ["all", "good"])
        .select("file_id", position, record_no, "reason", "text", "values")
        .where("NOT record_no <=> 0")
    )


def _header_positions(names: Sequence[str]) -> Column:
    """Return each name's 0-based index in ``header``, or null if it is missing or duplicated."""

    def find_position(name: Column) -> Column:
        is_unique = (
            F.array_size("header") - F.array_size(F.array_remove("header", name)) == 1
        )
        return F.when(is_unique, F.array_position("header", name).cast("int") - 1)

    return F.transform(F.lit(list(names)), find_position)


def _rejection_reason(fields: Column) -> Column:
    """Validate ``fields`` against ``header`` and return the rejection reason, or null if valid."""
    return (
        F.when(F.col("header").isNull(), "header")
        .when(fields.isNull(), "quoting")
        .when(F.array_size(fields) != F.array_size("header"), "field_count")
    )


def _parse_result_columns(
    text: Column, fields: Column, null_values: Sequence[str]
) -> list[Column]:
    """Return ``reason`` and ``text`` for rejected records, and selected ``values`` for the rest."""

    def get_value(position: Column) -> Column:
        field = F.get(fields, position)
        return F.when(~field.isin(*null_values), field)

    reason = _rejection_reason(fields)
    return [
        reason.alias("reason"),
        F.when(reason.isNotNull(), text).alias("text"),
        F.when(reason.isNull(), F.transform("positions", get_value)).alias("values"),
    ]


def _infer_types(records: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits each column's values. Collects one row per column."""
    type_ranks = (
        F.when(matches(F.col("text"), pattern), rank)
        for rank, (pattern, _) in enumerate(_TYPES.values())
    )
    cells = records.select(F.posexplode("values").alias("column", "text")).dropna()
    max_ranks = dict(
        cells.groupBy("column").agg(F.max(F.coalesce(*type_ranks))).collect()
    )
    return {
        name: list(_TYPES)[max_ranks.get(index, -1)] for index, name in enumerate(names)
    }
