"""Column expressions for cleaning web text.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so the work stays inside the JVM (and mostly inside
whole-stage code generation) no matter how large the table is.
"""

from __future__ import annotations

import html.entities
import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's ``str.split()`` treats as whitespace. Java's ``\s`` lacks
# U+001C..U+001F and U+0085, and ``\p{Z}`` adds the Unicode space, line and
# paragraph separators (no-break space, U+2000..U+200A, U+2028, U+2029, ...).
SPACE = r"[\s\p{Z}\x0B\x1C-\x1F\x85]"

# Anything that is not a letter, a digit or the ASCII space counts as a symbol
# for the junk filter (underscores, punctuation and combining marks included).
SYMBOL = r"[^\p{L}\p{N} ]"

# Markup is removed in one left-to-right scan, the way an HTML tokenizer reads
# it: at each "<" the first of these that matches wins. Comments, the doctype
# and the whole body of a raw-text element (script, style, template, up to its
# closing tag even with "</p>" inside a string, or to the end if unclosed) are
# dropped; any other tag ("<" then a letter, "/" or "!", up to the next ">")
# becomes a space. A "<!--" inside a script body is script text, not a
# comment. No back-references or look-around, so RE2-style engines run it too.
COMMENT = r"!--.*?-->"
DOCTYPE = r"!doctype[^>]*>"
RAW_TEXT_ELEMENTS = ("script", "style", "template")
TAG = r"[A-Za-z/!][^>]*>"
MARKUP = (
    "(?is)<(?:" + COMMENT + "|" + DOCTYPE
    + "".join(rf"|{name}(?:[\s/][^>]*)?>.*?(?:</{name}\s*>|\z)" for name in RAW_TEXT_ELEMENTS)
    + "|" + TAG + ")"
)

# A character reference: decimal, hexadecimal or named, always with ';'.
ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"

# Named character references: all of the HTML5 table in Python's standard
# library. Names are looked up in this order, so common ones come first.
COMMON_ENTITY_NAMES = (
    "amp lt gt quot apos nbsp copy reg trade middot hellip mdash ndash "
    "lsquo rsquo ldquo rdquo sbquo bdquo laquo raquo bull deg times divide "
    "plusmn sect para cent pound yen euro iexcl iquest shy ensp emsp thinsp "
    "zwnj zwj lrm rlm aacute eacute iacute oacute uacute agrave egrave igrave "
    "ograve ugrave acirc ecirc icirc ocirc ucirc auml euml iuml ouml uuml yuml "
    "Aacute Eacute Iacute Oacute Uacute Auml Ouml Uuml szlig ccedil Ccedil "
    "ntilde Ntilde aring Aring oslash Oslash aelig AElig "
    "AMP LT GT QUOT COPY REG"
).split()
ENTITY_NAMES = list(
    dict.fromkeys([*COMMON_ENTITY_NAMES, *(name[:-1] for name in html.entities.html5 if name.endswith(";"))])
)


def _named_entity_map() -> Column:
    # One literal that the optimizer reads once, instead of one expression for each of two thousand names.
    named = {"&" + name + ";": html.entities.html5[name + ";"] for name in ENTITY_NAMES}
    return F.from_json(F.lit(json.dumps(named)), "map<string,string>")


def decode_entities(c: Column) -> Column:
    """Decode character references exactly once, in one left-to-right pass.

    The text is split around every reference; each reference is decoded on its
    own and the pieces are glued back, so ``&amp;lt;`` gives ``&lt;`` and a
    decoded character can never start a second reference. Unknown names and
    invalid code points stay as written.
    """
    named = _named_entity_map()
    pieces = F.split(c, ENTITY, -1)
    found = F.regexp_extract_all(c, F.lit(ENTITY), 0)

    def decode_one(m: Column) -> Column:
        is_hex = m.startswith("&#x") | m.startswith("&#X")
        digits = F.regexp_replace(m, r"^&#[xX]?0*|;", "")
        cp = F.when(
            m.startswith("&#"),
            F.when(F.length(digits) > 7, F.lit(None).cast("bigint")).otherwise(
                F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits).cast("bigint")
            ),
        )
        valid = (cp >= 1) & (cp <= 0x10FFFF) & ~((cp >= 0xD800) & (cp <= 0xDFFF))
        as_char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
        return F.coalesce(F.try_element_at(named, m), F.when(valid, as_char), m)

    # ``found`` is one shorter than ``pieces``; zip_with pads it with a null.
    glued = F.zip_with(
        pieces,
        F.transform(found, decode_one),
        lambda piece, decoded: F.concat(piece, F.coalesce(decoded, F.lit(""))),
    )
    return F.when(c.contains("&"), F.array_join(glued, "")).otherwise(c)


def normalize_whitespace(c: Column) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim; null gives ''."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), SPACE + "+", " "))


def strip_markup(c: Column) -> Column:
    """Remove comments, the doctype and raw-text element bodies; other tags become spaces.

    One scan over the text (see ``MARKUP``); null gives ''.
    """
    return F.regexp_replace(F.coalesce(c, F.lit("")), MARKUP, " ")


# Page furniture dropped before text extraction: whole navigation, header,
# footer and aside elements, and div/aside/section blocks whose class or id
# names an advertisement, banner or cookie notice (innermost blocks only).
BOILERPLATE_ELEMENTS = ("nav", "footer", "aside", "header")
BOILERPLATE_MARKERS = r"(?:ad|ads|advert|advertisement|sponsored|banner|promo|cookie|newsletter)(?:[-_][\w-]*)?"


def strip_boilerplate(c: Column) -> Column:
    """Remove navigation, footer, aside, header and advertisement blocks from HTML."""
    t = F.coalesce(c, F.lit(""))
    for name in BOILERPLATE_ELEMENTS:
        t = F.regexp_replace(t, rf"(?is)<{name}\b[^>]*>.*?</{name}\s*>", " ")
    # A marker is a whole class name. Possessive repeats keep large blocks off the stack.
    name = rf"(?:class|id)\s*=\s*[\"']?(?:[^\"'>]*\s)?{BOILERPLATE_MARKERS}(?=[\s\"'>])"
    marked = rf"(?is)<(div|section|aside)\s(?:[^>]*\s)?{name}[^>]*>[^<]*+(?:<(?!/?\1\b)[^<]*+)*+</\1\s*>"
    return F.regexp_replace(t, marked, " ")


def html_to_text(c: Column) -> Column:
    """Visible text of possibly-HTML content: markup removed, entities decoded once,
    whitespace collapsed and trimmed. Text without ``<`` or ``&`` only has its
    whitespace normalised."""
    raw = F.coalesce(c, F.lit(""))
    stripped = F.when(raw.contains("<"), strip_markup(raw)).otherwise(raw)
    return normalize_whitespace(decode_entities(stripped))


def symbol_count(c: Column) -> Column:
    """Number of code points that are neither letters, digits nor the space."""
    return F.regexp_count(c, F.lit(SYMBOL))


def word_count(c: Column) -> Column:
    """Number of maximal runs of non-whitespace characters; 0 for null or blank text."""
    return F.coalesce(F.regexp_count(c, F.lit(r"[^\s\p{Z}\x0B\x1C-\x1F\x85]+")), F.lit(0)).cast("bigint")


# Curly quotes and invisible characters that typography fixing normalises.
SINGLE_QUOTES = "\u2018\u2019\u201a\u201b"
DOUBLE_QUOTES = "\u201c\u201d\u201e\u201f"
ZERO_WIDTH = "[\u200b\u200c\u200d\ufeff]"


def _computed_once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed in one place however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _formatted_once(t: Column) -> Column:
    t = F.translate(t, SINGLE_QUOTES + DOUBLE_QUOTES, "'" * len(SINGLE_QUOTES) + '"' * len(DOUBLE_QUOTES))
    return normalize_whitespace(_computed_once(F.regexp_replace(t, ZERO_WIDTH, ""), decode_entities))


def fix_formatting(c: Column) -> Column:
    """Straight quotes, no zero-width characters, no entities, whitespace collapsed; null gives ''.

    Repeated until the text no longer changes, so that nothing a decoded entity brings to light is left over. Every
    pass but the last decodes an entity or removes what the one before decoded, which bounds their number.
    """
    def again(told: Column) -> Column:
        return _computed_once(_formatted_once(told["text"]), lambda new: F.struct(new.alias("text"), (new == told["text"]).alias("done")))

    def until_unchanged(first: Column) -> Column:
        passes = F.sequence(F.lit(0), 2 * F.regexp_count(first, F.lit(";")) + 1)
        state = F.struct(first.alias("text"), F.lit(False).alias("done"))
        repeated = F.aggregate(passes, state, lambda told, _: F.when(told["done"], told).otherwise(again(told)), lambda told: told["text"])
        # Without any of these characters, another pass changes nothing.
        return F.when(first.rlike(f"[&{SINGLE_QUOTES}{DOUBLE_QUOTES}{ZERO_WIDTH[1:-1]}]"), repeated).otherwise(first)

    return _computed_once(_formatted_once(F.coalesce(c, F.lit(""))), until_unchanged)
