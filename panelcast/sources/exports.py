"""Read and write text outputs: CSV stage files and per-office TSV results."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Compress panel exports: with one line per date and brand, they are much larger than their inputs.
PANEL_COMPRESSION = "gzip"


def write_stage(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write rows as CSV files with a header."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    rows.write.csv(path, header=True, compression=compression, **whitespace_options)


def stage_write_actions(
    tables: Mapping[str, DataFrame], folder: str, compression: str | None = None
) -> list[Callable[[], None]]:
    """Return actions for ``run_concurrently`` that each write one table to ``folder/<name>``."""
    return [
        partial(write_stage, tables[name], f"{folder}/{name}", compression)
        for name in tables
    ]


def read_stage(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files, failing on any header or value that does not match ``schema``."""
    return spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_results(
    rows: DataFrame, path: str, columns: Sequence[str], sort_column: str
) -> None:
    """Write ``columns`` as headerless TSV files, partitioned by office.

    Reading an office's files in filename order yields lines sorted by ``sort_column``. Range
    partitioning spreads a large office across several tasks. Sampling the range boundaries scans
    ``rows`` an extra time, so pass a materialized table.
    """
    lines = rows.select(
        "office_id", sort_column, F.concat_ws("\t", *columns).alias("line")
    )
    lines.orderBy("office_id", sort_column).drop(sort_column).write.partitionBy(
        "office_id"
    ).text(path)


def read_results(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read ``write_results`` output, failing on any line that does not match ``schema_ddl``."""
    return spark.read.csv(
        path, f"{schema_ddl}, office_id bigint", sep="\t", mode="FAILFAST"
    )
