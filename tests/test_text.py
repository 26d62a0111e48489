"""Cleaning, filters and URL/topic functions on small hand-made rows."""

from pyspark.sql import functions as F

from textsieve.functions import text as T
from textsieve.functions import urls as U


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first()["o"]


def test_html_cases(spark):
    assert one(spark, T.html_to_text, "un<b>real</b>") == "un real"
    assert one(spark, T.html_to_text, '<script>x="</p>"</script><!-- c -->a &lt;b&gt; &amp;amp;') == "a <b> &amp;"
    assert one(spark, T.html_to_text, "1 < 2 and 3 > 2") == "1 < 2 and 3 > 2"
    assert one(spark, T.html_to_text, None) == ""
    assert one(spark, T.html_to_text, "<style>p{}</style><p>x</p><template>t</template>y") == "x y"
    assert one(spark, T.html_to_text, "a &#39;b&#39; &#x41; &#8212; &bogus; &#99999999;") == "a 'b' A — &bogus; &#99999999;"
    assert one(spark, T.html_to_text, "<html><script>never closed") == ""
    # A comment opener inside a script body is script text; the text after the script stays.
    assert one(spark, T.html_to_text, '<script>s="<!--";</script>seen--> <!-- <script> -->kept') == "seen--> kept"
    assert one(spark, T.html_to_text, "<!DOCTYPE html><!-- unclosed <p>x") == "x"


def test_whitespace(spark):
    assert one(spark, T.normalize_whitespace, "a \u001f\nb") == "a b"
    assert one(spark, T.normalize_whitespace, "  a​b  ") == "a​b"
    assert one(spark, T.normalize_whitespace, None) == ""


def test_symbol_filter_boundaries(spark):
    from textsieve.operators.quality import passes_filters

    rows = [("a" * 99,), ("a" * 100,), ("a" * 70 + "_" * 30,), ("a" * 69 + "_" * 31,), ("",)]
    df = spark.createDataFrame(rows, "t string").select(passes_filters(F.col("t")).alias("ok"))
    assert [r.ok for r in df.collect()] == [False, True, True, False, False]


def test_url_source_and_host(spark):
    assert one(spark, U.url_source, "https://u:p@Ex.com:80?q=1") == "u:p@Ex.com:80?q=1"
    assert one(spark, U.url_source, "a.com/x") == ""
    assert one(spark, U.url_source, "a.com/x/y") == "y"
    assert one(spark, U.url_source, None) == ""
    assert one(spark, U.url_host, "HTTPS://user:pw@WWW.Ex.com:8080/a?b") == "www.ex.com"
    assert one(spark, U.url_host, "ex.org/path") == "ex.org"
    assert one(spark, U.url_host, None) == ""


def test_credibility_and_blend(spark):
    urls = ["https://A.EDU", "https://reddit.com/a.org", "https://netflix.com", "https://a.net", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string").select(U.credibility(F.col("u")).alias("c"))
    assert [r.c for r in df.collect()] == [0.9, 0.75, 0.4, 0.6, 0.6]
    rows = spark.createDataFrame([(None,), (0.0,), (1.0,)], "s double").select(
        U.blend_score(F.col("s"), F.lit(0.6)).alias("b")
    )
    assert [round(r.b, 12) for r in rows.collect()] == [0.6, 0.3, 0.8]


def test_topic_slug(spark):
    assert one(spark, U.topic_slug, "C++ & AI") == "c_____ai"
    assert one(spark, U.topic_slug, "???") == "topic"
    assert one(spark, U.topic_slug, "  Tidal Battery ") == "tidal_battery"
    assert one(spark, U.topic_slug, "Žluť-kůň_1") == "žluť-kůň_1"


def test_fix_formatting_idempotent(spark):
    once = one(spark, T.fix_formatting, "\u201cquote\u201d it\u2019s a\u200bb &amp; c")
    assert once == '"quote" it\'s ab & c'
    assert one(spark, T.fix_formatting, once) == once


def test_fix_formatting_leaves_nothing_over(spark):
    told = {"&amp;amp;amp;": "&", "&amp;ldquo;": '"', "&amp;lt;b&amp;gt;": "<b>", "a; b &c; d": "a; b &c; d", "x&amp;#8203;y &amp;nbsp; z": "xy z"}
    for text, fixed in told.items():
        assert one(spark, T.fix_formatting, text) == fixed and one(spark, T.fix_formatting, fixed) == fixed


def test_word_count(spark):
    assert one(spark, T.word_count, "  two words ") == 2
    assert one(spark, T.word_count, None) == 0


def test_fix_formatting_computes_its_input_once(spark):
    fixed = spark.createDataFrame([("a &amp; b",)], "c string").select(T.fix_formatting(F.reverse("c")).alias("fixed"))
    assert fixed._jdf.queryExecution().analyzed().toString().count("reverse(") == 1
