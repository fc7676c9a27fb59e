"""Traffic-logger JSON-lines files.

Each line is meant to hold one object ``{"unix_time": epoch seconds,
"category_id": long, "ip": string, "type": string}``. Real files carry
trailing commas (array framing), ``[``/``]`` lines, blank lines and a cut-off
last line; those are tolerated or skipped, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from botsieve.functions.payloads import with_json_object
from botsieve.sources.topic import INTERACTION_FIELDS, decode_logger_lines

LINE_KEY = ["file", "line_no"]


def read_log_files(spark: SparkSession, path: str, name_pattern: str = r"([^/]+)$") -> DataFrame:
    """Read JSON-lines files into (file, line_no, line), numbering lines per file.

    Large files are split across tasks. Each task's rows keep file order, so a
    line's number is its index within its split plus the line counts of the
    file's earlier splits. Those counts form a table with one row per split
    (bounded by the number of input splits, which is known before the job
    runs), so it is broadcast back without a shuffle of the lines.
    """
    return number_lines(spark.read.option("lineSep", "\n").text(path), name_pattern)


# Above this many (file, split) pairs the per-split counts are joined back by
# shuffle instead of broadcast (about 100 bytes per pair).
MAX_BROADCAST_SPLITS = 1_000_000


def number_lines(text: DataFrame, name_pattern: str = r"([^/]+)$") -> DataFrame:
    """Number the rows of a text-source DataFrame per file, from 1, in file order.

    ``name_pattern`` extracts the file name (group 1) from the file's path.
    Lines are kept byte for byte; only the line feed ends a line. The table of
    per-split counts has at most one row per (file, split) pair, bounded by
    the files plus the input partitions, both known before the job runs; it is
    broadcast when that bound is under ``MAX_BROADCAST_SPLITS``.
    """
    raw = text.select(
        F.col("value").alias("line"),
        F.input_file_name().alias("_path"),
        F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = raw.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    bound = _split_pairs_bound(text)
    counts = F.broadcast(splits) if bound is not None and bound <= MAX_BROADCAST_SPLITS else splits
    numbered = raw.join(counts, ["_path", "_split"])
    return numbered.select(
        # Spark gives the path percent-encoded, but for plus signs.
        F.url_decode(F.replace(F.regexp_extract("_path", name_pattern, 1), F.lit("+"), F.lit("%2B"))).alias("file"),
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"),
        F.col("line"),
    )


def _split_pairs_bound(text: DataFrame) -> int | None:
    # Each input partition reads whole files or pieces of one file, so the
    # (file, split) pairs number at most files + partitions.
    try:
        return len(text.inputFiles()) + text.rdd.getNumPartitions()
    except Exception:
        return None


def _line_object(df: DataFrame) -> DataFrame:
    return with_json_object(df, F.col("line"), "_obj")


PARSED = "parsed"


def lines_with_status(lines: DataFrame) -> DataFrame:
    """Every line decoded once, with a status: ``parsed``, or why it was skipped
    (blank, framing for ``[``/``]`` lines, damaged).

    A line is first stripped of surrounding white space and one trailing
    comma; it is parsed only if it is then exactly one JSON object. The raw
    text is kept only for skipped lines. The fields come out of a one-row
    generator so filters on the status are evaluated on the parsed result
    instead of being pushed into (and repeating) the parse.
    """
    objects = decode_logger_lines(_line_object(lines.select(*LINE_KEY, "line")), "_obj")
    text = F.col("_obj_text")
    status = (
        F.when(F.col("_obj").isNotNull(), F.lit(PARSED))
        .when(F.coalesce(text, F.lit("")) == "", F.lit("blank"))
        .when(text.isin("[", "]"), F.lit("framing"))
        .otherwise(F.lit("damaged"))
    )
    row = F.struct(status.alias("status"), *[F.col(c) for c in INTERACTION_FIELDS])
    parsed = objects.select(*LINE_KEY, "line", F.inline(F.array(row)))
    return parsed.withColumn("line", F.when(F.col("status") != PARSED, F.col("line")))


def parsed_part(lines_status: DataFrame) -> DataFrame:
    return lines_status.where(F.col("status") == PARSED).select(*LINE_KEY, *INTERACTION_FIELDS)


def skipped_part(lines_status: DataFrame) -> DataFrame:
    return lines_status.where(F.col("status") != PARSED).select(*LINE_KEY, "line", F.col("status").alias("reason"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Decoded lines: file, line_no and the four interaction columns.

    A repeated line is a second event and gets its own row.
    """
    return parsed_part(lines_with_status(lines))


def skipped_log_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold no single JSON object, with the reason: blank, framing or damaged."""
    return skipped_part(lines_with_status(lines))


def lines_as_messages(lines: DataFrame) -> DataFrame:
    """One keyless message per line, the text published unchanged as UTF-8 bytes."""
    return lines.select(
        *LINE_KEY,
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
    )
