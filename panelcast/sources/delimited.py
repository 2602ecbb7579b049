"""Parse delimited lines into typed rows, recording a reason for every rejected line.

Parsing never fails a load. Each parser returns all lines except valid headers, with their typed
fields and a ``reason`` that is null for valid lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import DECIMAL, INTEGER, UNSIGNED, csv_fields, matches
from panelcast.session import small_table
from panelcast.sources.exports import read_stage
from panelcast.sources.folders import exists, materialize
from panelcast.sources.lines import read_text_files
from panelcast.sources.tables import SCHEMAS

FIELD_TYPES = {"date_no": "int", "day_of_week": "int", "brand": "int", "cnt": "bigint"}


@dataclass(frozen=True)
class Layout:
    """The integer fields and required header, if any, for one kind of TSV file."""

    fields: tuple[str, ...]
    header: str | None = None


LAYOUTS = {
    "history": Layout(
        ("date_no", "day_of_week", "brand", "cnt"), "date\tday_of_week\tbrand\tcnt"
    ),
    "horizon": Layout(("date_no", "day_of_week", "brand"), "date\tday_of_week\tbrand"),
    "released": Layout(("date_no", "brand", "cnt")),
    "requests": Layout(("date_no", "brand", "cnt")),
    "result": Layout(("date_no", "brand", "cnt")),
}

# Required sales file columns, each mapped to its validation regex, output column and data type.
VOLUME_FIELDS = {
    "year": (UNSIGNED, "sale_year", "int"),
    "month": (UNSIGNED, "sale_month", "int"),
    "sale_quantity": (f"(?:{DECIMAL})?", "sale_quantity", "double"),
}


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``."""
    return parsed.where(F.col("reason").isNull())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return parsed.where(F.col("reason").isNotNull())


def parse_tab_lines(lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Parse TSV lines of the given ``kinds``, validating each against its layout.

    The rejection reason is ``header`` for every line of a file whose required header is invalid,
    otherwise ``field_count`` or ``not_integer``. Fields absent from a line's layout are null.
    """
    layouts = {kind: LAYOUTS[kind] for kind in kinds}
    typed_columns = {}
    for name, data_type in FIELD_TYPES.items():
        positions = {
            k: F.lit(v.fields.index(name))
            for k, v in layouts.items()
            if name in v.fields
        }
        if positions:
            text = F.when(
                F.col("reason").isNull(), F.get("fields", _case_by_kind(positions))
            )
            typed_columns[name] = text.try_cast(data_type)
    required_header = _case_by_kind(
        {kind: F.lit(layout.header) for kind, layout in layouts.items()}
    )
    is_header = _is_first_line() & F.col("line").eqNullSafe(required_header)
    return (
        lines.where(F.col("kind").isin(*kinds) & ~is_header)
        .withColumn("fields", F.split("line", "\t"))
        .withColumn(
            "reason",
            _case_by_kind({k: _tab_rejection_reason(v) for k, v in layouts.items()}),
        )
        .withColumns(typed_columns)
        .drop("fields")
    )


def parse_volume_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV sales files, resolving columns by name from each file's header.

    The rejection reason is ``header`` for every line of a file whose header does not list each
    required column exactly once, otherwise ``quoting``, ``field_count`` or ``not_a_number``.
    """
    names, fields = F.col("names"), F.col("fields")
    has_valid_header = names.isNotNull()
    has_valid_numbers = F.lit(True)
    typed_columns = {}
    for name, (pattern, column, data_type) in VOLUME_FIELDS.items():
        text = F.get(fields, (F.array_position(names, name) - 1).cast("int"))
        has_valid_header &= F.size(names) - F.size(F.array_remove(names, name)) == 1
        has_valid_numbers &= matches(text, pattern)
        typed_columns[column] = F.when(
            F.col("reason").isNull(), text.try_cast(data_type)
        )
    reason = (
        F.when(~has_valid_header, "header")
        .when(fields.isNull(), "quoting")
        .when(F.size(fields) != F.size(names), "field_count")
        .when(~has_valid_numbers, "not_a_number")
    )
    parsed_arrays = F.struct(
        csv_fields(F.col("header")).alias("names"),
        csv_fields(F.col("line")).alias("fields"),
    )
    # Use a generator (inline) so Spark does not repeat the parsing in every filter on the arrays.
    return (
        lines.select("*", F.inline(F.array(parsed_arrays)))
        .where(~(_is_first_line() & has_valid_header))
        .withColumn("reason", reason)
        .withColumns(typed_columns)
        .drop("names", "fields")
    )


def write_tab_files(df: DataFrame, folder: str, kind: str) -> None:
    """Write TSV files for ``DelimitedSource`` in the layout of ``kind``, partitioned by office."""
    layout = LAYOUTS[kind]
    names = layout.header.split("\t") if layout.header else layout.fields
    renamed = df.select("office_id", *layout.fields).toDF("office_id", *names)
    writer = renamed.hint("rebalance", "office_id").write.partitionBy("office_id")
    writer.csv(folder, sep="\t", header=bool(layout.header))


class DelimitedSource:
    """Load forecast inputs from delimited text files, writing rejected lines to ``quarantine``.

    ``folder`` contains ``history``, ``horizon_a``, ``horizon_b``, ``released``, ``requests`` and
    ``volumes``, each partitioned by office (``office_id=N``), plus ``work_calendar.csv``.
    Only history, volumes and the calendar are required; other missing folders load as empty tables.
    A line's ID is its sequence number within its kind, so later lines supersede earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str, quarantine: str):
        self.spark = spark
        self.folder = folder
        self.quarantine = quarantine
        self._loaded: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self._loaded:
            self._loaded[name] = self._load(name)
        return self._loaded[name]

    def _load(self, name: str) -> DataFrame:
        match name:
            case "registrations":
                return self._tab_files("history", "history", "report_id")
            case "released_counts":
                return self._tab_files("released", "released", "release_id")
            case "forecast_requests":
                return self._tab_files("requests", "requests", "request_id")
            case "horizon_keys":
                return self._horizon("A").unionByName(self._horizon("B"))
            case "monthly_volumes":
                lines = read_text_files(self.spark, f"{self.folder}/volumes")
                accepted = self._set_aside_bad_lines(
                    parse_volume_lines(lines), "volumes"
                )
                return accepted.select(
                    "office_id", "sale_year", "sale_month", "sale_quantity"
                )
            case _:
                return read_stage(
                    self.spark, f"{self.folder}/{name}.csv", SCHEMAS[name]
                )

    def _horizon(self, stage: str) -> DataFrame:
        keys = self._tab_files(f"horizon_{stage.lower()}", "horizon", "line_id")
        return keys.drop("line_id").withColumn("stage", F.lit(stage))

    def _tab_files(self, subfolder: str, kind: str, id_column: str) -> DataFrame:
        if kind != "history" and not exists(self.spark, f"{self.folder}/{subfolder}"):
            fields_ddl = ", ".join(
                f"{name} {FIELD_TYPES[name]}" for name in LAYOUTS[kind].fields
            )
            return small_table(
                self.spark, [], f"{id_column} bigint, office_id bigint, {fields_ddl}"
            )
        lines = read_text_files(self.spark, f"{self.folder}/{subfolder}")
        parsed = parse_tab_lines(lines.withColumn("kind", F.lit(kind)), [kind])
        return self._set_aside_bad_lines(parsed, subfolder).select(
            F.col("sequence_no").alias(id_column), "office_id", *LAYOUTS[kind].fields
        )

    def _set_aside_bad_lines(self, parsed: DataFrame, subfolder: str) -> DataFrame:
        parsed = materialize(parsed.drop("header"))
        rejected = filter_rejected(parsed).select(
            "office_id", "file_path", "line_no", "reason", "line"
        )
        rejected.write.parquet(f"{self.quarantine}/{subfolder}")
        return filter_accepted(parsed)


def _case_by_kind(values_by_kind: dict[str, Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind, value)
            for kind, value in values_by_kind.items()
        )
    )


def _is_first_line() -> Column:
    return F.col("line_no") == F.col("header_no")


def _tab_rejection_reason(layout: Layout) -> Column:
    return (
        F.when(F.col("header") != F.lit(layout.header), "header")
        .when(matches(F.col("line"), "\t".join([INTEGER] * len(layout.fields))), None)
        .when(F.size("fields") != len(layout.fields), "field_count")
        .otherwise("not_integer")
    )
