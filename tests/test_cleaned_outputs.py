"""Curated content is cleaned text everywhere, and exports read back in every mode, empty ones included."""

import html.entities
import os

from pyspark.sql import functions as F

from textsieve.functions.text import decode_entities, html_to_text, strip_boilerplate
from textsieve.plans import accounting, curation, exports
from textsieve.sources.tables import table


def one(spark, text, change):
    return spark.createDataFrame([(text,)], "t string").select(change(F.col("t"))).first()[0]


def test_every_named_reference_is_decoded(spark):
    names = [n for n in html.entities.html5 if n.endswith(";")]
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    got = rows.select("n", decode_entities(F.concat(F.lit("&"), "n")).alias("t")).collect()
    assert {r.n: r.t for r in got} == {n: html.entities.html5[n] for n in names}
    assert one(spark, "&#00000000039;&#x000000041;&#99999999;", decode_entities) == "'A&#99999999;"


def test_custom_elements_keep_their_text(spark):
    assert one(spark, "<template-card>x</template-card> rest <script src=a>no</script>stays", html_to_text) == "x rest stays"


def test_boilerplate_blocks_of_any_size(spark):
    block = f"a<div class='box ad-top'>{'<b>x</b>' * 100_000}</div>b<section class=\"no-ad\">real article</section>"
    assert one(spark, block, lambda c: html_to_text(strip_boilerplate(c))) == "a b real article"


def test_curated_content_is_the_cleaned_text(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    cleaned = {r.seq: r.text for r in curation.html_to_text_job(spark, root).collect()}
    for job in (curation.curate_records_jaccard, exports.export_dataset_parquet, exports.jsonl_split_sink):
        rows = job(spark, root).select("seq", "content").collect()
        assert rows and all(r.content == cleaned[r.seq] for r in rows)


def test_full_mode_keeps_every_field(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    back = exports.csv_export(spark, root, mode="full")
    assert back.columns[:6] == ["url", "title", "content", "score", "scraped_at", "source"] and "seq" in back.columns
    assert back.count() == table(spark, root, "raw_records").count()
    assert "seq" in exports.export_dataset_csv(spark, root, mode="full").columns


def test_a_cleared_cache_reads_as_empty(spark, data_dir):
    assert accounting.cache_merge(spark, os.path.join(data_dir, "sf0.001"), cleared="*").count() == 0
