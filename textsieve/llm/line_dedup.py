"""Remove boilerplate lines that differ by a few characters at most.

Two lines within k edits of each other can't have an edit in each of k + 1 segments, so one segment
of the shorter occurs unchanged in the longer, near its own place (Li, Deng, Wang and Feng 2011).
Segments of every distinct line form an index by length, segment number and content; lines look up
their own substrings there, and what they find is verified by an automaton that keeps, for each
number of edits, the reachable diagonals as bits of one integer.

A line counts as boilerplate by the company it keeps: licence notes and menus stand between other
lines in every document, the lines of copied documents between the same ones. The latter are
left to whole-document deduplication.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.components import connected_components
from textsieve.llm.sizes import broadcast_if_small
from textsieve.session import materialize

#: Shorter lines are compared for equality only: a few edits change what they say.
LEAST_LENGTH = 20
#: An edit changes the counts of two letters by one each at most. These letters are counted, modulo 16.
_COUNTED = "etaoinsrhldcumgf"


def _letter_counts(line: str) -> Column:
    """How often each counted letter occurs, modulo 16, packed into one number."""
    counts = [(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(c)))).cast("long").bitwiseAND(F.lit(15)) for c in _COUNTED]
    return reduce(lambda total, c: F.shiftleft(total, 4).bitwiseOR(c), counts)


def _count_distance(a: Column, b: Column) -> Column:
    """By how many letters two lines differ at least; differences of more than 8 may seem smaller, never larger."""
    digits = [[F.shiftright(x, 4 * i).bitwiseAND(F.lit(15)) for x in (a, b)] for i in range(len(_COUNTED))]
    parts = [(x - y).bitwiseAND(F.lit(15)) for x, y in digits]
    return reduce(Column.__add__, [F.least(x, 16 - x) for x in parts])


def _key(length: Column, number: int, text: Column) -> Column:
    return F.xxhash64(length, F.lit(number), text)


def _segment(length: Column, number: int, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of a segment of a line of the given length."""
    start = F.floor(length * number / (edits + 1)).cast("int")
    return start, F.floor(length * (number + 1) / (edits + 1)).cast("int") - start


def _index_keys(edits: int) -> Column:
    keys = []
    for i in range(edits + 1):
        start, size = _segment(F.col("length"), i, edits)
        keys.append(_key(F.col("length"), i, F.substring(F.col("line"), start + 1, size)))
    return F.array(*keys)


def _probe_keys(edits: int) -> Column:
    """Keys of all substrings that could be a segment of a line as long or up to `edits` shorter.

    With i edits at most before segment i and edits - i behind it, its shift lies within i of its
    own place and within edits - i of its place counted from the end.
    """
    keys = []
    for less in range(edits + 1):
        other = F.col("length") - less
        for i in range(edits + 1):
            start, size = _segment(other, i, edits)
            for shift in range(max(-i, less - (edits - i)), min(i, less + edits - i) + 1):
                at = start + shift
                keys.append(F.when((at >= 0) & (at + size <= F.col("length")), _key(other, i, F.substring(F.col("line"), at + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without_common_start(pair: Column) -> Column:
    """The two texts of a struct (a, b) from the first letter in which they differ, each reversed."""
    a, b = pair["a"], pair["b"]
    steps = F.sequence(F.ceil(F.log2(F.length(a) + F.length(b) + 1)).cast("int"), F.lit(0), F.lit(-1))

    def longer(common: Column, power: Column) -> Column:
        tried = common + F.call_function("shiftleft", F.lit(1), power)
        return F.when(F.left(a, tried) == F.left(b, tried), tried).otherwise(common)

    rest = F.aggregate(steps, F.lit(0), longer)
    return _bind(rest, lambda n: F.struct(*[F.reverse(F.substr(x, n + 1)).alias(name) for x, name in ((a, "a"), (b, "b"))]))


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether text `b` becomes text `a` by at most `edits` insertions, deletions and replacements.

    Only what lies between the common start and the common end is compared, letter by letter. After j
    letters of b, bit d + edits of state e is set if at most e edits lead from them to the first j + d
    letters of a. Only these 2 * edits + 1 diagonals matter; once all bits are gone, the rest is skipped.
    """
    mask = (1 << (2 * edits + 1)) - 1
    begin = [F.lit(0).alias("j")] + [F.lit(((1 << (e + 1)) - 1) << edits & mask).alias(f"r{e}") for e in range(edits + 1)]

    def compare(letters: Column) -> Column:
        a, b = letters["a"], letters["b"]

        def step(state: Column, letter: Column) -> Column:
            equal = [F.when(F.get(a, state["j"] + d - edits) == letter, 1 << d).otherwise(0) for d in range(2 * edits + 1)]

            def move(same: Column) -> Column:
                after: list[Column] = []
                for e in range(edits + 1):
                    now = state[f"r{e}"].bitwiseAND(same)
                    if e:
                        fewer = state[f"r{e - 1}"]  # replace the letter, or leave it out
                        now = now.bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
                        now = now.bitwiseOR(F.shiftleft(after[-1], 1)).bitwiseAND(F.lit(mask))  # put in a letter of a
                    after.append(now)
                return F.struct((state["j"] + 1).alias("j"), *[x.alias(f"r{e}") for e, x in enumerate(after)])

            return F.when(state[f"r{edits}"] == 0, state).otherwise(_bind(reduce(Column.bitwiseOR, equal), move))

        longer = F.size(a) - F.size(b)
        last = F.aggregate(b, F.struct(*begin), step, lambda state: state[f"r{edits}"])
        return (F.abs(longer) <= edits) & (last.bitwiseAND(F.call_function("shiftleft", F.lit(1), longer + edits)) != 0)

    def split(pair: Column) -> Column:
        # An empty text would split into one empty letter.
        return F.struct(*[F.filter(F.split(pair[x], ""), lambda letter: letter != "").alias(x) for x in ("a", "b")])

    trimmed = _bind(F.struct(a.alias("a"), b.alias("b")), _without_common_start)
    return _bind(_bind(_bind(trimmed, _without_common_start), split), compare)


def similar_lines(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs (a, b) of ids of lines within `edits` edits, from rows (line_id, line) that may repeat."""
    long_lines = lines.withColumn("length", F.length("line")).where(F.col("length") >= LEAST_LENGTH)
    told = materialize(
        long_lines.select("line_id", _letter_counts("line").alias("counts"), _index_keys(edits).alias("own"), _probe_keys(edits).alias("looked_up"))
        .dropDuplicates(["line_id"])
    )
    index = told.select(F.explode("own").alias("segment"), F.col("line_id").alias("a"), F.col("counts").alias("counts_a"))
    probes = told.select(F.explode("looked_up").alias("segment"), F.col("line_id").alias("b"), F.col("counts").alias("counts_b"))
    # The lowest bit of a count tells odd from even: a cheap test that few pairs pass to the full one.
    odd = F.col("counts_a").bitwiseXOR(F.col("counts_b")).bitwiseAND(F.lit(0x1111111111111111))
    close = (F.bit_count(odd) <= 2 * edits) & (_count_distance(F.col("counts_a"), F.col("counts_b")) <= 2 * edits)
    pairs = index.join(probes, (index["segment"] == probes["segment"]) & (F.col("a") != F.col("b")) & close)
    pairs = materialize(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    wanted = materialize(pairs.select(F.col("a").alias("line_id")).union(pairs.select("b")).distinct())
    texts = lines.join(broadcast_if_small(wanted), "line_id").dropDuplicates(["line_id"])
    return (
        pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("line_b")), "b")
        .where(within_edits(F.col("line_a"), F.col("line_b"), edits))
        .select("a", "b")
    )


def _with_company(places: DataFrame) -> DataFrame:
    """The frequent lines (those with a number of texts) with the lines next to them and next to their block.

    own_text tells whether the document has enough lines of its own not to be an altered copy: more
    than a third of its lines, or more than half of its letters.
    """
    document = Window.partitionBy("key")
    rare = F.when(F.col("texts").isNull(), F.col("line_id"))
    found = places
    for side, order in (("before", F.col("n")), ("behind", F.col("n").desc())):
        passed = document.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        found = found.withColumn(f"next_{side}", F.lag("line_id").over(document.orderBy(order))).withColumn(f"block_{side}", F.last(rare, True).over(passed))
    own_lines, own_letters = F.count(rare).over(document), F.sum(F.when(rare.isNotNull(), F.col("size")).otherwise(0)).over(document)
    found = found.withColumn("own_text", (3 * own_lines > F.count("*").over(document)) | (2 * own_letters > F.sum("size").over(document)))
    sides = [F.coalesce(f"{x}_{a}", f"{x}_{b}", F.lit(0)).alias(f"{x}_{a}") for x in ("next", "block") for a, b in (("before", "behind"), ("behind", "before"))]
    return found.where("texts is not null").select("key", "doc_id", "n", "kind", "own_text", *sides)


def _in_new_company(places: DataFrame, least_documents: int) -> DataFrame:
    """Kinds whose lines, or whose blocks, stand between ever new lines, with the first place of each.

    Blocks between the same two lines count once, so that altered copies can't outvote other documents.
    """

    def mostly_new(x: str) -> Column:
        return 3 * F.least(F.count_distinct(f"{x}_before"), F.count_distinct(f"{x}_behind")) > 2 * F.count("*")

    new_lines = mostly_new("next") & (F.count_distinct("key") >= least_documents)
    lines = places.groupBy("kind").agg(F.min(F.struct("doc_id", "n")).alias("first"), new_lines.alias("new_lines"))
    blocks = places.where("own_text").groupBy("kind", "block_before", "block_behind").agg(F.min("key").alias("key")).groupBy("kind").agg((mostly_new("block") & (F.count_distinct("key") >= least_documents)).alias("new_blocks"))
    return lines.join(blocks, "kind", "left").where("new_lines or new_blocks").select("kind", "first")


def remove_boilerplate_lines(docs: DataFrame, edits: int = 2, least_documents: int = 3) -> DataFrame:
    """Drop lines that stand in many documents in ever new company, but for the first of each kind.

    docs has doc_id and text. Lines, cut at line feeds, are of one kind if they are equal or linked by
    steps of at most `edits` edits. Equal texts count as one, however often they were copied. A kind
    that stands in at least `least_documents` different texts is frequent; a refrain or the rows of a table in
    one document are not. It goes if more than two thirds of its places differ in the line before, and as many in the line behind.
    Blank lines are no company. Nor are adjacent frequent lines, so that a notice of several lines is
    judged as one; but documents that consist mostly of frequent lines may be altered copies, and
    don't count for that. At either end of a text the other neighbour counts for the missing one. The
    place with the smallest (doc_id, line number) stays. Blank lines stay. Returns all columns of docs
    with the shortened text, and n_lines and n_removed. A null text stays null and has no lines.
    """
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    keyed = docs.select(F.struct(*rest).alias("row"), F.split("text", "\n").alias("lines"), F.xxhash64("text").alias("key"))
    lines = keyed.select(F.explode("lines").alias("line")).where("trim(line) <> ''").select(F.xxhash64("line").alias("line_id"), "line")
    kinds = connected_components(similar_lines(lines, edits))

    told = F.transform("lines", lambda x: F.when(F.trim(x) != "", F.struct(F.xxhash64(x).alias("line_id"), F.octet_length(x).alias("size"))))
    once = keyed.select("key", F.col("row.doc_id").alias("doc_id"), told.alias("told")).groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("told").alias("told"))
    places = (
        once.select("key", "doc_id", F.posexplode("told").alias("n", "line"))
        .where("line is not null")
        .select("key", "doc_id", "n", "line.*")
        .join(broadcast_if_small(kinds.withColumnRenamed("node", "line_id")), "line_id", "left")
        .withColumn("kind", F.coalesce("component", "line_id"))
        .drop("component")
    )
    places = materialize(places)
    frequent = materialize(places.groupBy("kind").agg(F.count_distinct("key").alias("texts")).where(F.col("texts") >= least_documents))
    places = materialize(_with_company(places.join(broadcast_if_small(frequent), "kind", "left")))
    boilerplate = materialize(_in_new_company(places, least_documents))
    removed = materialize(
        places.join(broadcast_if_small(boilerplate), "kind")
        .withColumn("is_first", F.struct("doc_id", "n").eqNullSafe(F.col("first")))
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.array_sort(F.collect_set("n")).alias("everywhere"),
            F.array_sort(F.collect_set(F.when(~F.col("is_first"), F.col("n")))).alias("but_first"),
        )
    )
    # Of equal texts, only the one with the smallest doc_id holds the first place of a kind.
    gone = F.when(F.col("row.doc_id").eqNullSafe(F.col("first_doc")), F.col("but_first")).otherwise(F.col("everywhere"))
    shortened = keyed.join(broadcast_if_small(removed), "key", "left").withColumn("removed", gone)
    # What lies between removed lines stays.
    ends = F.concat("removed", F.array(F.size("lines")))
    kept = F.flatten(F.transform(ends, lambda end, i: F.slice("lines", F.coalesce(F.get("removed", i - 1), F.lit(-1)) + 2, end - F.coalesce(F.get("removed", i - 1), F.lit(-1)) - 1)))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return shortened.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in rest],
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )
