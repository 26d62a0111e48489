"""File outputs: JSONL, CSV and Parquet, per split or partition, plus the dataset card."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textsieve.operators.ordering import SPLITS

BOM = "\ufeff"
DELIMITERS = {",": ",", "comma": ",", "\t": "\t", "tab": "\t", ";": ";", "semicolon": ";"}


def _ordered(df: DataFrame, order_by: Sequence[str], first: Sequence[str] = ()) -> DataFrame:
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order_by).sortWithinPartitions(*first, *order_by)


def write_jsonl(df: DataFrame, path: str, order_by: Sequence[str] = ("seq",), mode: str = "overwrite") -> None:
    """JSON lines in order, every field written (nulls as null), non-ASCII unescaped."""
    _ordered(df, order_by).write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_split_jsonl(df: DataFrame, path: str, order_by: Sequence[str] = ("seq",),
                      split_col: str = "split", hidden: Sequence[str] = (), mode: str = "overwrite") -> None:
    """One JSONL folder per split (``split=train`` ...), rows in order inside each.

    Columns in ``hidden`` may give the order but are not written. Mode ``append`` adds to folders written before.

    A split without rows still gets a folder that reads as zero rows.
    """
    (
        _ordered(df, order_by, first=[split_col])
        .drop(*hidden)
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .partitionBy(split_col)
        .json(path)
    )
    _ensure_split_folders(df.drop(*hidden), path, split_col, "json")


def _ensure_split_folders(df: DataFrame, path: str, split_col: str, fmt: str) -> None:
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    empty = df.limit(0).drop(split_col)
    for name in SPLITS:
        folder = os.path.join(path, f"{split_col}={name}")
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder)):
            empty.write.mode("overwrite").format(fmt).save(folder)


def write_scoped_jsonl(df: DataFrame, path: str, cards: DataFrame, scope: str, order_by: Sequence[str] = ("seq",), split_col: str = "split") -> None:
    """JSONL folders for each scope and split (``topic=a/split=train`` ...), written in one job.

    ``cards`` names every scope; splits without rows get a folder without files.
    """
    parts = _ordered(df, [scope, *order_by], first=[scope, split_col])
    parts.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(scope, split_col).json(path)
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf)
    missing = cards.select("name", F.filter(F.array(*[F.when(F.col("splits")[s] == 0, s) for s in SPLITS]), F.isnotnull).alias("empty"))
    for card in missing.where("size(empty) > 0").toLocalIterator():
        for name in card["empty"]:
            fs.mkdirs(jvm.org.apache.hadoop.fs.Path(os.path.join(path, f"{scope}={card['name']}", f"{split_col}={name}")))


def write_split_parquet(df: DataFrame, path: str, order_by: Sequence[str] = ("seq",),
                        split_col: str = "split") -> None:
    """Parquet partitioned by split, every column and value unchanged."""
    _ordered(df, order_by, first=[split_col]).write.mode("overwrite").partitionBy(split_col).parquet(path)


def write_card(card: DataFrame, path: str) -> None:
    """The dataset card as a single JSON file (the card is one row)."""
    card.coalesce(1).write.mode("overwrite").json(path)


# ------------------------------------------------------------------- CSV


def csv_options(delimiter: str = ",") -> dict[str, str]:
    """Writer and reader options under which every value round-trips exactly."""
    return {
        "header": "true",
        "sep": DELIMITERS.get(delimiter, delimiter),
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
        "lineSep": "\n",
    }


def write_csv(df: DataFrame, path: str, delimiter: str = ",", bom: bool = False,
              single_file: bool = False) -> bool:
    """CSV with a header. Empty input writes nothing and returns False.

    ``bom`` starts every file with the UTF-8 byte order mark by prefixing the
    first header name with U+FEFF.
    """
    if df.isEmpty():
        return False
    out = df
    if bom:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**csv_options(delimiter)).csv(path)
    return True


def read_csv(spark: SparkSession, path: str, schema: StructType | str, delimiter: str = ",") -> DataFrame:
    """Read an exported CSV back with a fixed schema; a leading BOM is dropped."""
    opts = csv_options(delimiter)
    # Written empty strings are quoted ("") and nulls are bare; read them back that way.
    opts["emptyValue"] = ""
    opts["nullValue"] = "\u0000"
    opts["enforceSchema"] = "true"
    return spark.read.options(**opts).schema(schema).csv(path)


def export_splits_csv(df: DataFrame, path: str, delimiter: str = ",", bom: bool = False,
                      include_index: bool = False, split_col: str = "split",
                      index_col: str = "index") -> list[str]:
    """One CSV folder per split present; absent splits are skipped.

    With ``include_index`` the leading unnamed column is the row's 0-based
    position in its split (``index_col`` must already hold it).
    """
    written = []
    present = [r[0] for r in df.select(split_col).distinct().collect()]
    for name in SPLITS:
        if name not in present:
            continue
        part = df.filter(F.col(split_col) == name)
        cols = [c for c in part.columns if c not in (split_col, index_col)]
        if include_index:
            part = _ordered(part, [index_col]).select(F.col(index_col).alias(""), *cols)
        else:
            part = part.select(*cols)
        if write_csv(part, os.path.join(path, name), delimiter, bom):
            written.append(name)
    return written
