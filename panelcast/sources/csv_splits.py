"""Splittable record reader for CSV files of any size with multiline quoted fields.

Whether a line break ends a record depends on all preceding text, which is why Spark's built-in
multiline reader assigns each file to a single task. This reader scans each split for both possible
start states: outside and inside a quoted field. It then chains the per-split summaries to resolve
the actual start states. No task processes more than one split, one record, or one file's summaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.functions.text import has_unclosed_quote
from panelcast.sources.folders import materialize

_SPLIT_KEY = ["file_id", "split"]
# Maps each start state's column suffix to whether that state is inside a quoted field.
_INITIAL_QUOTE_STATES = {"from_outside": False, "from_inside": True}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty records from the files under a folder, stripping the trailing LF or CRLF.

    Returns the file path as ``file_id``, the record's starting ``line_no``, its ``text`` and
    ``is_closed``. The flag is false from a record with an unclosed quote to the end of its file.
    That remainder can be arbitrarily large, so it is returned as one row per line.
    """
    lines = materialize(_scan_quote_states(spark, folder))
    record_no = (
        F.col("ends_before")
        + _select_by_start_state("ends")
        + _select_by_start_state("open").cast("int")
    )
    numbered_lines = lines.join(
        materialize(_split_start_states(lines)), _SPLIT_KEY
    ).select(
        "file_id",
        (F.col("lines_before") + F.col("line_no")).alias("line_no"),
        "text",
        (record_no <= F.col("ends_total")).alias("is_closed"),
        record_no.alias("record"),
        (_select_by_start_state("was_open") | _select_by_start_state("open")).alias(
            "is_partial"
        ),
    )
    needs_merge = F.col("is_partial") & F.col("is_closed")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    multiline_records = (
        numbered_lines.where(needs_merge)
        .groupBy("file_id", "record", "is_closed")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("text"),
        )
    )
    records = (
        numbered_lines.where(~needs_merge)
        .drop("is_partial")
        .unionByName(multiline_records)
        .drop("record")
    )
    return records.withColumn("text", F.regexp_replace("text", r"\r\z", "")).where(
        "text <> ''"
    )


def _scan_quote_states(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line and compute its quote state for both possible start states of its split.

    For each start state, add whether a quote ``was_open`` before the line, whether one is ``open``
    after it, and the running count of record ``ends`` within the split.
    """
    text = F.col("value")
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_no"),
        text.alias("text"),
        has_unclosed_quote(text).alias("open_from_outside"),
        has_unclosed_quote(F.concat(F.lit('"'), text)).alias("open_from_inside"),
    )
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("read_no")
    window_columns = {"line_no": F.row_number().over(split_window)}
    for suffix, is_inside in _INITIAL_QUOTE_STATES.items():
        is_open = F.col(f"open_{suffix}")
        window_columns[f"was_open_{suffix}"] = F.lag(is_open, default=is_inside).over(
            split_window
        )
        window_columns[f"ends_{suffix}"] = F.count_if(~is_open).over(split_window)
    return (
        _accumulate_quote_states(lines, split_window)
        .withColumns(window_columns)
        .drop("read_no")
    )


def _split_start_states(lines: DataFrame) -> DataFrame:
    """Resolve whether each split ``starts_inside`` quotes, and its line and record offsets."""
    summary_columns = [
        "line_no",
        *(
            f"{name}_{suffix}"
            for name in ("open", "ends")
            for suffix in _INITIAL_QUOTE_STATES
        ),
    ]
    splits = lines.groupBy(_SPLIT_KEY).agg(
        *(F.max_by(c, "line_no").alias(c) for c in summary_columns)
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    record_ends = _select_by_start_state("ends")
    return (
        _accumulate_quote_states(splits, file_window)
        .withColumn(
            "starts_inside", F.lag("open_from_outside", default=False).over(file_window)
        )
        .select(
            *_SPLIT_KEY,
            "starts_inside",
            (F.sum("line_no").over(file_window) - F.col("line_no")).alias(
                "lines_before"
            ),
            (F.sum(record_ends).over(file_window) - record_ends).alias("ends_before"),
            F.sum(record_ends).over(Window.partitionBy("file_id")).alias("ends_total"),
        )
    )


def _accumulate_quote_states(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-step quote state transitions into cumulative states over ``window``.

    A step preserves the state, flips it, or resets it to a fixed value. The current state is
    therefore the last reset value (or the start state if none), flipped once per subsequent flip.
    """
    from_outside, from_inside = (
        F.col(f"open_{suffix}") for suffix in _INITIAL_QUOTE_STATES
    )
    steps = steps.withColumn(
        "is_flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    is_flipped = F.col("is_flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != is_flipped),
        ignorenulls=True,
    ).over(window)
    states = {
        f"open_{suffix}": F.coalesce(last_reset, F.lit(is_inside)) != is_flipped
        for suffix, is_inside in _INITIAL_QUOTE_STATES.items()
    }
    return steps.withColumns(states).drop("is_flipped")


def _select_by_start_state(name: str) -> Column:
    """Select the column variant that matches the split's actual start state."""
    from_outside, from_inside = (
        F.col(f"{name}_{suffix}") for suffix in _INITIAL_QUOTE_STATES
    )
    return F.when(F.col("starts_inside"), from_inside).otherwise(from_outside)
