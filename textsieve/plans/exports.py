"""Exports and projections: CSV in three column modes, Parquet and JSONL per split,
and the landed-JSONL entry point of curation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions.text import fix_formatting, html_to_text
from textsieve.functions.urls import url_source
from textsieve.operators import projection as P
from textsieve.operators.ordering import global_rank
from textsieve.plans.curation import curate, write_outputs
from textsieve.session import scratch_path
from textsieve.sinks import files
from textsieve.sources.jsonl import numbered_in_file, rejected_lines, scan_records, with_other_fields
from textsieve.sources.tables import table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "raw_records")


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return curate(_records(spark, root), metric="ratio").dataset


# --------------------------------------------------------------- projections


def project_basic(spark: SparkSession, root: str) -> DataFrame:
    return P.project_basic(_records(spark, root), keep=("seq",))


def project_detailed(spark: SparkSession, root: str) -> DataFrame:
    return P.project_detailed(_records(spark, root), keep=("seq",))


def project_full(spark: SparkSession, root: str) -> DataFrame:
    return P.project_full(_records(spark, root), keep=("seq",))


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    r = _records(spark, root)
    return r.select("seq", *P.flatten_columns(r, ["metadata"]))


def project_custom(spark: SparkSession, root: str, columns=("url", "title")) -> DataFrame:
    return P.project_custom(_records(spark, root), columns, keep=("seq",))


def url_source_job(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select("seq", url_source(F.col("url")).alias("source"))


def strip_boilerplate_job(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of pages with navigation, footer, aside and ad blocks removed first."""
    from textsieve.functions.text import strip_boilerplate

    r = _records(spark, root)
    return r.select("seq", html_to_text(strip_boilerplate(F.col("content"))).alias("text"))


def fix_formatting_job(spark: SparkSession, root: str) -> DataFrame:
    visible = _records(spark, root).select("seq", html_to_text(F.col("content")).alias("text"))
    return visible.select("seq", fix_formatting(F.col("text")).alias("text"))


# ----------------------------------------------------------------------- CSV


def _export_read_back(spark: SparkSession, df: DataFrame, name: str, delimiter: str = ",", bom: bool = False,
                      mode: str = "detailed") -> DataFrame:
    path = scratch_path(spark, name)
    projected = P.project(df, mode)
    if not files.write_csv(projected, path, delimiter, bom):
        return spark.createDataFrame([], projected.schema)
    return files.read_csv(spark, path, projected.schema, delimiter)


def csv_export(spark: SparkSession, root: str, delimiter: str = ",", mode: str = "detailed") -> DataFrame:
    """Records exported as CSV (detailed mode by default) and read back."""
    return _export_read_back(spark, _records(spark, root), "csv", delimiter, False, mode)


def csv_export_bom(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """Records exported as CSV whose files start with a UTF-8 BOM, read back."""
    return _export_read_back(spark, _records(spark, root), "csv-bom", delimiter, True)


def _splits_with_index(dataset: DataFrame) -> DataFrame:
    from textsieve.operators.ordering import row_index_in_split

    return row_index_in_split(dataset, index_col="index")


def export_dataset_csv(spark: SparkSession, root: str, mode: str = "detailed", delimiter: str = ",",
                       bom: bool = False, include_index: bool = False) -> DataFrame:
    """Curated splits exported as one CSV folder per split; rows read back with their split."""
    dataset = _curated(spark, root)
    path = scratch_path(spark, "export-csv")
    projected = P.project(dataset, mode, keep=("seq", "split"))
    if include_index:
        projected = _splits_with_index(projected)
    fields = [c for c in projected.columns if c not in ("seq", "split", "index")]
    if mode == "full":
        fields.append("seq")
    indexed = ["index"] if include_index else []
    written = files.export_splits_csv(projected.select("split", *indexed, *fields), path, delimiter, bom, include_index)
    schema = projected.select(*indexed, *fields).schema
    parts = [files.read_csv(spark, os.path.join(path, s), schema, delimiter).withColumn("split", F.lit(s))
             for s in written]
    if not parts:
        return projected.select("split", *indexed, *fields).limit(0)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("split", *[c for c in out.columns if c != "split"])


def csv_export_splits(spark: SparkSession, root: str, delimiter: str = ",") -> DataFrame:
    """Curated splits as per-split CSV with the 0-based index column, read back."""
    return export_dataset_csv(spark, root, "detailed", delimiter, False, True).select(
        "split", "index", "url", "title", "content", "score", "source"
    )


def export_dataset_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Curated dataset as Parquet partitioned by split plus the card; read back."""
    result = curate(_records(spark, root), metric="ratio")
    path = scratch_path(spark, "export-parquet")
    files.write_split_parquet(result.dataset, os.path.join(path, "data"))
    files.write_card(result.card, os.path.join(path, "dataset_card"))
    return spark.read.schema(result.dataset.schema).parquet(os.path.join(path, "data")).select(
        "seq", "url", "title", "content", "score", "scraped_at", "split"
    )


def jsonl_split_sink(spark: SparkSession, root: str) -> DataFrame:
    """Curated dataset written as one JSONL folder per split and read back."""
    dataset = _curated(spark, root)
    path = os.path.join(scratch_path(spark, "jsonl-splits"), "splits")
    files.write_split_jsonl(dataset, path)
    schema = dataset.drop("split").schema
    back = spark.read.schema(schema).json(path)
    return back.select("seq", "url", "title", "content", "score", "scraped_at", "split")


# ---------------------------------------------------------------- landed JSONL


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "landed_lines")


def jsonl_scan(spark: SparkSession, root: str) -> DataFrame:
    """Valid record lines of the landed files."""
    return scan_records(_lines(spark, root))


def jsonl_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of non-blank landed lines that are not valid records."""
    return rejected_lines(_lines(spark, root))


def export_jsonl_full(spark: SparkSession, root: str) -> DataFrame:
    """Landed records as CSV with every field that any of them holds, read back with the line each row came from.

    ``other`` lists a row's non-empty cells beyond the six leading columns, by name.
    """
    keys = ["_file", "_line_no"]
    records = scan_records(_lines(spark, root), keys=("file", "line_no", "line")).withColumnsRenamed({"file": keys[0], "line_no": keys[1]})
    ranked = global_rank(P.project_full(with_other_fields(records).drop("line"), keep=keys), keys, rank_col="_place")
    fields = [c for c in ranked.columns if c not in (*keys, "_place")]
    path = scratch_path(spark, "csv-full")
    if not files.write_csv(ranked.select(fields), path):
        fields, back = list(P.LEADING_FULL), ranked.select(F.struct(*P.LEADING_FULL).alias("row"), "_place")
    else:
        schema = ", ".join(f"`{c}` {'double' if c == 'score' else 'string'}" for c in fields)
        read = files.read_csv(spark, path, schema)
        # Part files are written in order, and so are the rows within each.
        numbered = numbered_in_file(read.select(F.struct(*[F.col(f"`{c}`") for c in fields]).alias("row"), "_metadata"), "_n")
        back = global_rank(numbered, ["file", "_n"], rank_col="_place").select("row", "_place")
    cells = [F.struct(F.lit(c).alias("name"), F.col("row")[c].alias("value")) for c in sorted(fields) if c not in P.LEADING_FULL]
    other = F.array(*cells).cast("array<struct<name:string,value:string>>")

    def text_or_empty(name: str) -> F.Column:
        cell = F.col("row")[name]
        return cell if name == "score" else F.coalesce(cell, F.lit(""))

    return ranked.select(*keys, "_place").join(back, "_place").select(
        F.col("_file").alias("file"), F.col("_line_no").alias("line_no"), *[text_or_empty(c).alias(c) for c in P.LEADING_FULL],
        F.filter(other, lambda cell: F.coalesce(cell["value"], F.lit("")) != "").alias("other"),
    )


def curate_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Curation straight from landed lines, ordered by (file, line_no), Jaccard near-dup rule."""
    lines = _lines(spark, root)
    run = scratch_path(spark, "curate-landed")
    rejected_lines(lines).write.mode("overwrite").parquet(os.path.join(run, "rejects"))
    records = with_other_fields(scan_records(lines, keys=("file", "line_no", "line"))).drop("line")
    keyed = global_rank(records, ["file", "line_no"], rank_col="_order")
    result = curate(keyed, metric="jaccard", key="_order", source="landed_lines")
    write_outputs(result, run, key="_order", hidden=("_order",))
    return result.dataset.select("file", "line_no", "url", "title", "content", "score", "scraped_at", "split")
