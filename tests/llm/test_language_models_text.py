"""The training-text operators against plain Python on small rows and on the sample tables."""

import hashlib
import os
import random
import re
import struct
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from textsieve.llm import (
    components,
    decontamination,
    jobs,
    language_id,
    line_dedup,
    main_text,
    near_dedup,
    packing,
    quality_rules,
    secret_scan,
    substring_dedup,
    web_archive,
)
from textsieve.sources.tables import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, key long"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    """Sample documents with nulls, and made-up rows: ties, repeated rows, blanks, one endless word, a very long text."""
    found = table(spark, os.path.join(data_dir, "odd"), "documents").selectExpr("doc_id", "text", "lang", "1L key").limit(400)
    passage = " ".join(f"Wort{i}" for i in range(60))
    odd = [
        (-1, None, None), (-2, "", "en"), (-3, " \n\t ", None), (-4, "a", "en"), (-5, "x" * 50_000, None),
        (-6, passage, "de"), (-7, f"eins {passage} zwei", "de"), (-7, f"eins {passage} zwei", "de"),
        (-8, "ja " * 20_000, "de"), (-9, "你好 \U0001f600 \x00", "zh"), (-10, "a b c", "en"), (-11, "A b C", "en"),
    ]
    return found.union(spark.createDataFrame([(*r, 2) for r in odd], COLUMNS)).cache()


@pytest.fixture(scope="module")
def rows(docs):
    return docs.collect()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def texts(rows):
    return {r.doc_id: r.text or "" for r in rows}


def test_repeated_passages_go(docs, rows, empty):
    seen, words = Counter(), [(r.doc_id, WORD.findall(r.text or "")) for r in rows]
    for _, w in words:
        seen.update(tuple(w[k : k + 35]) for k in range(len(w) - 34))
    expected = []
    for doc_id, w in words:
        gone = set()
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                gone |= set(range(k, k + 35))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected.append((doc_id, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, substring_dedup.repeated_passages(docs).collect())) == sorted(expected)
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_repeated_passages_go_whatever_the_number_of_buckets(docs, monkeypatch):
    whole = sorted(map(tuple, substring_dedup.repeated_passages(docs).collect()))
    monkeypatch.setattr(substring_dedup, "BUCKET_WINDOWS", 40)
    assert sorted(map(tuple, substring_dedup.repeated_passages(docs).collect())) == whole


@pytest.mark.parametrize("starts", [[], [0], [3, 70_000], [5, 80_000, 80_001, 2_000_000]])
def test_gaps_between_windows_survive_packing(starts):
    packed = substring_dedup._packed_gaps(np.array(starts, np.int64))
    assert substring_dedup._unpacked_gaps(packed, len(starts)).tolist() == starts


def test_near_duplicate_groups_equal_all_pairs(docs, rows, empty):
    sets = {}
    for i, t in texts(rows).items():
        w = WORD.findall(t.translate(ASCII_LOWER))
        sets[i] = frozenset(tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))) if w else frozenset()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicate_groups(docs, shingle=4).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_duplicate_groups(empty).count() == 0


def test_a_large_group_of_near_copies_is_joined_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    base = [f"w{i}" for i in range(100)]
    copies = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(90)]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(copies, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_connected_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(3).shuffle(order)
    edges = [*zip(order, order[1:], strict=False), (500, 501), (7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [*[(i, 0) for i in range(200)], (500, 500), (501, 500)]


def test_benchmark_passages_are_found(spark, docs, rows, empty, data_dir):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = table(spark, os.path.join(data_dir, "odd"), "benchmark").union(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "A, b"), (-4, "É")], "item_id long, text string")
    )
    windows = defaultdict(set)
    for r in items.collect():
        w = word.findall((r.text or "").translate(ASCII_LOWER))
        for k in range(max(1, len(w) - 9)):
            if w:
                windows[tuple(w[k : k + 10])].add(str(r.item_id))
    expected = set()
    for r in rows:
        w, hit, found = word.findall((r.text or "").translate(ASCII_LOWER)), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (x := tuple(w[k : k + n])) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[x]
        expected.add((r.doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = decontamination.benchmark_overlap(docs, items).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(rows)
    assert not decontamination.benchmark_overlap(docs, items.limit(0)).where("contaminated").count()
    assert decontamination.benchmark_overlap(empty, items).count() == 0


def test_secrets_and_their_places(spark):
    # Credentials made up for the test.
    told = [
        (1, "ééé Password = 'hunter22' and token=token:abcdefgh"), (2, None), (3, "AKIA" + "Q" * 15 + " AKIA" + "Q" * 16),
        (4, "api_key: " + "0a" * 12), (5, "ghp_" + "g1" * 18 + " -----BEGIN RSA PRIVATE KEY-----"), (6, ""), (1, "secret:123456"),
    ]
    got = secret_scan.secret_spans(spark.createDataFrame(told, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.spans) for r in got) == [
        (1, "assign:0:13"), (1, "assign:4:24"), (2, ""), (3, "access:20:40"), (4, "assign:0:33,hex:9:33"),
        (5, "code_host:0:40,private_key:41:72"), (6, ""),
    ]
    assert {r.doc_id: r.n_hex for r in got}[4] == 1


def test_trigrams_that_a_match_must_hold():
    assert secret_scan.trigram_query("ab(cd|e)?f+") == []
    assert set(secret_scan.trigram_query("x+(abcd|[Ee]fg)y?")) == {frozenset(("abc", "bcd")), frozenset(("efg",))}


def test_language_of_held_out_documents(spark, data_dir, empty):
    root = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in table(spark, root, "documents").collect()}
    held_out = [r for r in jobs.languages(spark, root).collect() if r.held_out]
    right = sum(r.lang_pred == truth[r.doc_id] for r in held_out)
    assert len(held_out) > 100 and right >= 0.97 * len(held_out)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in held_out)
    assert language_id.predicted_languages(empty).count() == 0


def test_text_vectors_sum_the_products_of_rotated_letters():
    texts = ["Ab c", "", "42", "x" * 3, "été"]
    got = language_id.text_vectors(texts, language_id._is_letter())
    for text, vector in zip(texts, got, strict=True):
        letters = f" {text.lower()} " if any(c.isalpha() for c in text) else ""
        own = [language_id._letter(ord(c)).astype(int) for c in letters]
        total = sum((np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in zip(own, own[1:], own[2:], strict=False)), np.zeros(language_id.SIZE))
        assert vector @ total >= 0.98 * np.linalg.norm(total)
        assert bool(vector.any()) == bool(own)


def test_scripts_with_thousands_of_letters_need_little_memory():
    # Made-up strings of ideographs: nearly every run of three letters is new.
    letters = np.random.default_rng(1).integers(0x4E00, 0x9000, (400, 1600))
    texts = ["".join(map(chr, row)) for row in letters]
    is_letter = language_id._is_letter()
    tracemalloc.start()
    vectors = language_id.text_vectors(texts, is_letter)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vectors.any(1).all()
    assert peak < 300_000_000


def test_texts_without_letters_have_no_language(docs):
    got = {r.doc_id: r for r in language_id.predicted_languages(docs).collect()}
    assert {got[i].lang_pred for i in (-1, -2, -3)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())


def test_quality_counts_and_verdicts(docs, rows, empty, spark, data_dir):
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    expected = set()
    for r in rows:
        text, repeated, lines, again = r.text or "", set(), set(), 0
        w = WORD.findall(text)
        seen = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        for k in range(len(w) - 7):
            if seen[tuple(w[k : k + 8])] > 1:
                repeated |= set(range(k, k + 8))
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in lines
                lines.add(line)
        failed = len(w) < 20 or 100 * len(repeated) > 30 * len(w)
        expected.add((r.doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated), failed))
    got = quality_rules.quality_verdicts(docs, model).collect()
    assert {tuple(r)[:7] for r in got} == expected and not any(r.kept and r.base_failed for r in got)
    assert quality_rules.quality_verdicts(empty, model).count() == 0

    root = os.path.join(data_dir, "sf0.01")
    judged = table(spark, root, "labels").join(jobs.text_quality(spark, root), "doc_id").where("not base_failed")
    kept = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert kept.get((1, False), 0) <= 0.02 * kept[1, True] and kept.get((0, True), 0) <= 0.3 * kept[0, False]


def test_a_large_source_of_junk_does_not_make_junk_usual(spark, data_dir):
    # Junk made up for the test: half of all texts, from one source; and single texts of a rare length and without letters.
    good = table(spark, os.path.join(data_dir, "sf0.01"), "documents").where("lang = 'en'").join(
        table(spark, os.path.join(data_dir, "sf0.01"), "labels").where("quality = 1"), "doc_id").select("doc_id", "text", "lang", "source").collect()
    rng = random.Random(8)

    def junk(words, letters="#%&@~^§¤¬QXZJ"):
        return " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(words))

    told = [tuple(r) for r in good] + [(-i, junk(rng.randint(30, 300)), "en", "noisy") for i in range(10, 10 + len(good))]
    told += [(-1, junk(20_000), "en", "src1"), (-2, junk(100, "#%&@~^§¤¬"), None, "src2")]
    docs = spark.createDataFrame(told, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality_rules.quality_verdicts(docs, jobs.tokenizer_file("piece_bpe_32k.model")).where("kept").collect()}
    assert not [i for i in kept if i < 0]
    assert len(kept) >= 0.9 * len(good)


def test_packed_tokens_equal_the_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made up for the test: texts that spell out the token for the end of a text.
    spelt = [(-20, "a <|endoftext|> b", "en", 2), (-21, "<|endoftext|><|endoftext|>\n\n <|endoftext|>x <|endoftext", "en", 2)]
    once = docs.dropDuplicates(["doc_id"]).union(docs.sparkSession.createDataFrame(spelt, COLUMNS))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(once, path).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in (texts(rows) | {r[0]: r[1] for r in spelt}).items():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = [i for r in own for i in r.ids]
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *r.ids)) and r.doc_tokens == len(ids) for r in own)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert sum(r.length for r in own) <= 1024
    assert packing.pack_documents(empty, path).count() == 0


def test_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(50):
        places = sorted({0, *rng.sample(range(1, 60), 25), 60})
        prices = [rng.choice((0, 2, 8)) for _ in places]
        if max(b - a for a, b in zip(places, places[1:], strict=False)) > 10:
            continue
        least = [0]
        for k in range(1, len(places)):
            least.append(min(least[i] + 10 - places[k] + places[i] + prices[k] for i in range(k) if places[k] - places[i] <= 10))
        cuts = packing.best_cuts(places, prices, 10)
        cost = sum(10 - b + a + prices[places.index(b)] for a, b in zip(cuts, cuts[1:], strict=False))
        assert cost == least[-1]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_similar_lines_equal_all_pairs(spark, edits):
    rng, lines = random.Random(5), set()
    for _ in range(40):
        base = [rng.choice("abcdeé fgh") for _ in range(rng.randint(20, 40))]
        for _ in range(6):
            line = list(base)
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(("", "x", "z"))
            lines.add("".join(line))
    lines = [x for x in sorted(lines) if len(x) >= line_dedup.LEAST_LENGTH]
    got = line_dedup.similar_lines(spark.createDataFrame([*enumerate(lines), (0, lines[0])], "line_id long, line string"), edits)
    expected = {(i, j) for j, b in enumerate(lines) for i, a in enumerate(lines[:j]) if edit_distance(a, b) <= edits}
    assert {tuple(r) for r in got.collect()} == expected


def test_within_edits_of_short_and_empty_texts(spark):
    rng = random.Random(6)
    texts = ["", *("".join(rng.choice("aé😀") for _ in range(rng.randint(1, 7))) for _ in range(30))]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    for r in pairs.withColumn("close", line_dedup.within_edits(pairs.a, pairs.b, 2)).collect():
        assert r.close == (edit_distance(r.a, r.b) <= 2), r


def test_boilerplate_lines_go_and_copied_documents_stay(spark, docs, empty):
    notice = "This text may be copied under licence number {}"
    told = [(i, f"Story {i} begins\n{notice.format(i)}\n\nand ends with {i * 7}", i) for i in range(5)]
    told += [(10 + i, "One\nTwo\nThree", 0) for i in range(4)] + [(20, None, 0), (21, "", 0)]
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate_lines(spark.createDataFrame(told, "doc_id long, text string, n_lines int")).collect()}
    assert got[0].text == told[0][1]
    assert [got[i].text for i in range(1, 5)] == [f"Story {i} begins\n\nand ends with {i * 7}" for i in range(1, 5)]
    assert {got[i].text for i in range(10, 14)} == {"One\nTwo\nThree"} and got[20].text is None and got[21].text == ""
    assert line_dedup.remove_boilerplate_lines(docs).count() == docs.count() and line_dedup.remove_boilerplate_lines(empty).count() == 0


def shortened(spark, told):
    rows = line_dedup.remove_boilerplate_lines(spark.createDataFrame(told, "doc_id long, text string")).collect()
    return {r.doc_id: r.text for r in rows}


def test_notices_of_two_lines_and_between_blank_lines_go(spark):
    told = [(i, f"Story {i}\nAll rights are reserved\nAsk before you copy this\nends {i * 7}") for i in range(5)]
    told += [(10 + i, f"Tale {i}\n\nSubscribe to our weekly letter\n\nstops {i * 7}") for i in range(5)]
    got = shortened(spark, told)
    assert got[0] == told[0][1] and got[10] == told[5][1]
    assert [got[i] for i in range(1, 5)] == [f"Story {i}\nends {i * 7}" for i in range(1, 5)]
    assert [got[i] for i in range(11, 15)] == [f"Tale {i}\n\n\nstops {i * 7}" for i in range(1, 5)]


def test_tables_and_refrains_of_one_document_stay(spark):
    table_rows = "\n".join(f"Measured at noon, station north: {i} degrees\nremark {i * i}" for i in range(10, 50))
    poem = "\n".join(f"Verse {i} tells of {i * 7} ships\nAnd the river runs on to the sea" for i in range(5))
    told = [(1, table_rows), (2, poem), (3, poem), (4, "Nothing to see here")]
    assert shortened(spark, told) == dict(told)


def test_altered_copies_keep_their_lines(spark):
    lines = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(9)]
    told = [(i, "\n".join([*lines[: i % 9], hashlib.sha256(f"new {i}".encode()).hexdigest(), *lines[i % 9 + 1 :]])) for i in range(36)]
    assert shortened(spark, told) == dict(told)


def test_copies_of_a_document_do_not_shield_a_notice(spark):
    notice = "Printed with kind permission"
    told = [(i, f"Story {i}\n{notice}\nends {i * 7}") for i in range(10, 16)]
    told += [(i, f"Copied tale\n{notice}\nand its end") for i in [*range(5), *range(20, 60)]]
    got = shortened(spark, told)
    assert got[0] == f"Copied tale\n{notice}\nand its end"
    assert {got[i] for i in [*range(1, 5), *range(20, 60)]} == {"Copied tale\nand its end"}
    assert [got[i] for i in range(10, 16)] == [f"Story {i}\nends {i * 7}" for i in range(10, 16)]


def test_archives_give_back_every_payload(spark):
    tricky = "<p>a</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    told = [(1, "http://b.a/", tricky), (2, "http://b.a/", tricky + "\r\n"), (3, None, None), (4, "x", tricky), (5, "http://www.b.a/\nc", ""), (6, "u", "é\r\n\r" * 50)]
    pages = spark.createDataFrame(told, "page_id long, url string, html string")
    got = web_archive.archived_pages(pages).collect()
    expected = {(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i == 4 else "response", 1 if i == 4 else None) for i, _, h in told}
    assert {tuple(r)[:5] for r in got} == expected
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert web_archive.archived_pages(pages.limit(0)).count() == 0


def test_runs_are_merged_in_order():
    rng = random.Random(2)
    for count in range(9):
        runs = [sorted((rng.randrange(30),) for _ in range(rng.randrange(12))) for _ in range(count)]
        assert list(web_archive.merged(runs)) == sorted(x for r in runs for x in r)


def test_article_text(spark):
    notice = "<div>We and our partners keep a few files on your device</div>"
    told = [
        (1, "http://a/1", "<nav>Menu</nav><article><h1>A &amp;  b</h1><p><b>c<br>d<p>e<div class='comments'>no</div></article><footer>f</footer>"),
        (2, "http://a/2", f"<p>First story</p>{notice}<p>goes on &lt;here&gt;</p><script>'</p>'</script>"),
        (3, "http://a/3", f"<p>Second story</p>{notice}<p>ends</p>"),
        (4, None, None), (5, "x", ""), (6, "http://b/1", notice),
    ]
    pages = spark.createDataFrame(told, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_text(pages).collect()}
    expected = {1: "A & b\n\nc d\n\ne", 2: "First story\n\ngoes on <here>", 3: "Second story\n\nends", 4: "", 5: "", 6: "We and our partners keep a few files on your device"}
    assert got == {i: (t, len(t)) for i, t in expected.items()}
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_names_of_wrappers_do_not_cost_the_article():
    story = "<p>A long story about the river and all that it carries to the sea</p><p>It goes on</p>"
    kept = (["A long story about the river and all that it carries to the sea", "It goes on"])
    for page in (
        f"<div class='layout has-sidebar'><article>{story}</article><div class='sidebar'>Links</div></div>",
        f"<div class='no-ads'><main>{story}</main></div><p>{'Other text ' * 30}</p>",
        f"<form id='aspnetForm'><article>{story}</article></form>",
        f"<main><section class='social science'>{story}</section><div class='share social'>Tell others</div></main>",
        f"<article>{story}<div class='commentlist'><p>{'Great read! ' * 50}</p></div></article><form>Your name</form>",
    ):
        assert main_text.blocks_of(page) == (kept, True), page


def test_copied_pages_and_reprinted_stories_keep_their_text(spark):
    story = [f"Part {i} of a story that is long enough to be told from any other" for i in "abc"]
    footer = ["We and our partners keep a few files on your device", "Write to our office if you would like to know more"]

    def page(*blocks):
        return "".join(f"<p>{b}</p>" for b in blocks)

    told = [(1, "http://a/1", page(*story)), (2, "http://a/2", page(*story))]
    told += [(3, "http://b/3", page("Monday", *story, "More on Monday", *footer)), (4, "http://b/4", page("Friday", *story, "More on Friday", *footer))]
    told += [(i, f"http://b/{i}", page(f"News number {i}", *footer)) for i in range(5, 9)]
    got = {r.page_id: r.text.split("\n\n") for r in main_text.main_text(spark.createDataFrame(told, "page_id long, url string, html string")).collect()}
    assert got[1] == got[2] == story
    assert got[3] == ["Monday", *story, "More on Monday"] and got[4] == ["Friday", *story, "More on Friday"]
    assert [got[i] for i in range(5, 9)] == [[f"News number {i}"] for i in range(5, 9)]
