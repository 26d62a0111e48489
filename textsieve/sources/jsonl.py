"""Landed JSONL lines: validation into records and a quarantine of bad lines.

A line is a record when, trimmed of spaces, tabs and CR, it starts with ``{``
and ends with ``}``, parses as exactly one strict JSON object (double quotes,
no NaN, nothing after it) and its ``url``, ``title``, ``content`` and
``scraped_at`` are strings or null and ``score`` a number or null. The line is
parsed once, as the single element of a JSON array, with Spark's strict
variant parser: anything around or after the object then breaks the array or
adds an element. Blank lines are neither records nor rejects.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions.text import SPACE
from textsieve.session import materialize

TEXT_FIELDS = ("url", "title", "content", "scraped_at")
NUMBER_FIELDS = ("score",)
RECORD_COLUMNS = ("url", "title", "content", "score", "scraped_at")
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))$"


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$[0].{name}", "variant"))


def classify_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``_kind`` ('record', 'reject' or 'blank') and the parsed record fields."""
    trimmed = F.regexp_replace(F.col(line), r"^[ \t\r]+|[ \t\r]+$", "")
    blank = F.regexp_replace(F.coalesce(F.col(line), F.lit("")), SPACE + "+", "") == ""
    shaped = trimmed.startswith("{") & trimmed.endswith("}")
    v = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]")))
    single_object = (
        F.schema_of_variant(F.variant_get(v, "$[0]", "variant")).startswith("OBJECT")
        & F.variant_get(v, "$[1]", "variant").isNull()
    )
    typed = F.lit(True)
    for name in TEXT_FIELDS:
        t = _field_type(v, name)
        typed = typed & (t.isNull() | t.isin("STRING", "VOID"))
    for name in NUMBER_FIELDS:
        t = _field_type(v, name)
        typed = typed & (t.isNull() | (t == "VOID") | t.rlike(_NUMBER_TYPES))
    is_record = F.coalesce(shaped & v.isNotNull() & single_object & typed, F.lit(False))
    kind = F.when(blank, F.lit("blank")).when(is_record, F.lit("record")).otherwise(F.lit("reject"))
    fields = [
        F.when(F.col("_kind") == "record", F.try_variant_get(F.col("_v"), f"$[0].{name}", "string")).alias(name)
        for name in TEXT_FIELDS
    ] + [
        F.when(F.col("_kind") == "record", F.try_variant_get(F.col("_v"), "$[0].score", "double")).alias("score")
    ]
    return (
        lines.withColumn("_v", F.when(shaped & ~blank, v))
        .withColumn("_kind", kind)
        .select("*", *fields)
        .drop("_v")
    )


def scan_records(lines: DataFrame, keys: Sequence[str] = ("file", "line_no"), line: str = "line") -> DataFrame:
    """Valid record lines as rows (absent fields null; ``{}`` a row of nulls)."""
    out = classify_lines(lines, line).filter(F.col("_kind") == "record")
    return out.select(*keys, *RECORD_COLUMNS)


def rejected_lines(lines: DataFrame, keys: Sequence[str] = ("file", "line_no"), line: str = "line") -> DataFrame:
    """Non-blank lines that are not records, with the original text unchanged."""
    out = classify_lines(lines, line).filter(F.col("_kind") == "reject")
    return out.select(*keys, line)


def with_other_fields(records: DataFrame, line: str = "line") -> DataFrame:
    """Add a column for every field that any record line holds besides the usual five.

    Types come from all records; where they disagree, the column is text. Fields keep their nesting.
    """
    found = records.agg(F.schema_of_variant_agg(F.try_parse_json(line)).alias("s")).first()["s"]
    if not found or not found.startswith("OBJECT<"):
        return records
    words = {"OBJECT": "STRUCT", "VARIANT": "STRING", "VOID": "STRING"}
    ddl = re.sub(r"`[^`]*`|\b(?:OBJECT(?=<)|VARIANT\b|VOID\b)(?!:)", lambda m: words.get(m[0], m[0]), found)
    fields = records.select(F.from_json(F.lit("{}"), ddl).alias("all")).schema["all"].dataType.names
    told = records.withColumn("_all", F.from_json(line, ddl))
    return told.select(*records.columns, *[F.col("_all").getField(n).alias(n) for n in fields if n not in RECORD_COLUMNS])


def numbered_in_file(rows: DataFrame, number: str = "line_no") -> DataFrame:
    """Add the 1-based place of every row in its file to rows just read from files, and the file's URI as ``file``.

    A file may be read in many splits: each counts its own rows, and starts after the counts of those before it. So
    the numbers don't depend on how files are cut, and no file has to fit into a task.
    """
    told = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"))
    told = materialize(told)
    splits = told.groupBy("file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return told.join(splits, ["file", "_start"]).withColumn(number, place).drop("_start", "_id", "_first", "_before")


def read_jsonl_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all ``.jsonl`` files under a folder: file (its path below the folder), line_no and line.

    Only line feeds end a line; blank lines count.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.jsonl").text(folder)
    numbered = numbered_in_file(lines.withColumnRenamed("value", "line"))
    below = F.substring_index(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), f"/{folder.rstrip('/').rsplit('/', 1)[-1]}/", -1)
    return numbered.select(below.alias("file"), "line_no", "line")
