"""Readers that turn raw text from tables, landing files or text files into numbered lines.

Each reader returns one row per non-empty line: the columns that identify its file, ``line_no``
(1-based, counting empty lines), ``line`` (without a trailing CR or leading byte-order mark), and
the number and text of the file's first non-empty line as ``header_no`` and ``header``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.operators.ordering import running_totals
from panelcast.sources.folders import materialize

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Landing record schema, in field order. The raw line comes last because it may contain tabs.
LANDING_FIELDS = {
    "file_id": "bigint",
    "office_id": "bigint",
    "kind": "string",
    "header_no": "int",
    "line_no": "int",
    "line": "string",
}


def with_lines_and_header(files_df: DataFrame) -> DataFrame:
    """Split each file's ``body`` into a ``lines`` array and add ``header`` and ``header_no``."""
    body = F.col("body")
    text = F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))).otherwise(
        body
    )
    unix_text = F.replace(F.concat(text, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    return (
        files_df.select(
            "file_id", "office_id", "kind", F.split(unix_text, "\n").alias("lines")
        )
        .withColumn("header", F.get(F.array_remove("lines", ""), 0))
        .withColumn("header_no", F.array_position("lines", F.col("header")))
    )


def split_bodies(files_df: DataFrame) -> DataFrame:
    """Explode files stored one per row, with their full text in ``body``, into numbered lines."""
    return (
        with_lines_and_header(files_df)
        .select("*", F.posexplode("lines").alias("position", "line"))
        .withColumn("line_no", F.col("position") + 1)
        .where(F.col("line") != "")
        .drop("lines", "position")
    )


def write_landing_lines(lines_df: DataFrame, folder: str) -> None:
    """Write raw lines to text files in the landing directory.

    Each line is stored verbatim, prefixed with tab-separated source metadata. Many source files
    share an output file, which avoids creating millions of small files.
    """
    lines_df.select(F.concat_ws("\t", *LANDING_FIELDS)).write.text(folder)


def read_landing_lines(
    spark: SparkSession, folder: str, headers: bool = True
) -> DataFrame:
    """Read the output of ``write_landing_lines``. Disable ``headers`` for headerless formats."""
    fields = F.split("value", "\t", len(LANDING_FIELDS))
    lines_df = spark.read.text(folder, lineSep="\n").select(
        *(
            fields[i].cast(LANDING_FIELDS[name]).alias(name)
            for i, name in enumerate(LANDING_FIELDS)
        )
    )
    if not headers:
        return lines_df.withColumn("header", F.lit(None).cast("string"))
    headers_df = lines_df.where(F.col("line_no") == F.col("header_no"))
    return lines_df.join(
        materialize(headers_df.select("file_id", F.col("line").alias("header"))),
        "file_id",
    )


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from the files under ``folder/office_id=N/``, identified by ``file_path``.

    Large files are read in splits, so line numbers are derived from the line counts of preceding
    splits. ``sequence_no`` numbers all lines globally by office, file name and line position.
    """
    raw_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    office_id = F.regexp_extract("_metadata.file_path", ".*/office_id=([^/]+)/", 1)
    lines_df = materialize(
        raw_df.select(
            office_id.cast("bigint").alias("office_id"),
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("read_no"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    return (
        lines_df.where(F.col("line") != "")
        .join(_split_offsets(lines_df), ["office_id", "file_path", "split"])
        .select(
            "office_id",
            "file_path",
            "header",
            "header_no",
            "line",
            (F.col("read_no") + F.col("file_offset")).alias("line_no"),
            (F.col("read_no") + F.col("offset")).alias("sequence_no"),
        )
    )


def _split_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each split's file header and the offsets that map ``read_no`` to line numbers."""
    non_empty_read_no = F.when(F.col("line") != "", F.col("read_no"))
    splits_df = lines_df.groupBy("office_id", "file_path", "split").agg(
        F.count("*").alias("size"),
        F.max("read_no").alias("last_no"),
        F.min(non_empty_read_no).alias("first_filled_no"),
        F.min_by("line", non_empty_read_no).alias("first_line"),
    )
    file_window = Window.partitionBy("office_id", "file_path").orderBy("split")
    office_window = Window.partitionBy("office_id").orderBy("file_path", "split")
    splits_df = materialize(splits_df)
    office_counts_df = splits_df.groupBy("office_id").agg(F.sum("size").alias("lines"))
    office_offsets_df = running_totals(office_counts_df, [], "office_id", ["lines"])
    cumulative_lines = F.col("lines_before") + F.sum("size").over(office_window)
    splits_df = splits_df.join(office_offsets_df, "office_id")
    return splits_df.withColumns(
        {
            "file_offset": F.sum("size").over(file_window) - F.col("last_no"),
            "offset": cumulative_lines - F.col("last_no"),
            "header": F.first("first_line", ignorenulls=True).over(file_window),
        }
    ).withColumn(
        "header_no",
        F.min(F.col("first_filled_no") + F.col("file_offset")).over(file_window),
    )
