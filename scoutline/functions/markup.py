"""Markup helpers: feed times, entity decoding and HTML-to-text, as Spark expressions.

Entity decoding reuses Spark's XML reader: named HTML entities become
numeric references, stray ampersands are escaped, and ``from_xml`` decodes the result.
Unknown names are left as written. References that name no character are dropped, except that
two that name the halves of a surrogate pair are read as the character they stand for.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric references for the named HTML entities.
ENTITY_CODES: dict[str, str] = {
    name[:-1]: "".join(f"&#{ord(c)};" for c in text) for name, text in html5.items() if name.endswith(";")
}
# References to the halves of surrogate pairs: D800 to DBFF, then DC00 to DFFF.
HIGH_HALF = r"&#(?:0*(?:5529[6-9]|55[3-9]\d\d|56[0-2]\d\d|563[01]\d)|[xX]0*[dD][89abAB][0-9a-fA-F]{2});"
LOW_HALF = r"&#(?:0*(?:563[2-9]\d|56[4-9]\d\d|57[0-2]\d\d|573[0-3]\d|5734[0-3])|[xX]0*[dD][c-fC-F][0-9a-fA-F]{2});"
# References beyond the last character, 10FFFF.
BEYOND = (
    r"&#0*(?:[1-9]\d{7,}|[2-9]\d{6}|1[2-9]\d{5}|11[2-9]\d{4}|111[5-9]\d{3}|1114[2-9]\d\d|11141[2-9]\d|111411[2-9]);"
    r"|&#[xX]0*(?:[1-9a-fA-F][0-9a-fA-F]{6,}|[2-9a-fA-F][0-9a-fA-F]{5}|1[1-9a-fA-F][0-9a-fA-F]{4});"
)
# Characters that XML forbids, written as themselves or as references.
FORBIDDEN = (
    r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
    r"|&#0*(?:[0-8]|1[124-9]|2[0-9]|3[01]);|&#[xX]0*(?:[0-8bcefBCEF]|1[0-9a-fA-F]);"
)

XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "ignoreSurroundingSpaces": "false"}

# US zone names read as fixed offsets, as RFC 822 defines them.
ZONE_OFFSETS: list[tuple[str, str]] = [
    ("GMT", "+0000"), ("UT", "+0000"), ("UTC", "+0000"), ("Z", "+0000"),
    ("EST", "-0500"), ("EDT", "-0400"), ("CST", "-0600"), ("CDT", "-0500"),
    ("MST", "-0700"), ("MDT", "-0600"), ("PST", "-0800"), ("PDT", "-0700"),
]


def number_entities(text: Column) -> Column:
    """Write named HTML entities as numeric references; other names stay as written."""
    codes = F.from_json(F.lit(json.dumps(ENTITY_CODES)), "map<string,string>")
    names = F.array_distinct(F.regexp_extract_all(text, F.lit("&([A-Za-z][A-Za-z0-9]*);"), F.lit(1)))

    def numbered(acc: Column, name: Column) -> Column:
        whole = F.concat(F.lit("&"), name, F.lit(";"))
        return F.replace(acc, whole, F.coalesce(F.try_element_at(codes, name), whole))

    return F.aggregate(names, text, numbered)


def join_surrogates(text: Column) -> Column:
    """Write each pair of references to surrogate halves as one reference to their character."""
    def code(reference: Column) -> Column:
        digits = F.regexp_extract(reference, "([0-9a-fA-F]+);", 1)
        return F.when(F.lower(reference).contains("x"), F.conv(digits, 16, 10)).otherwise(digits).cast("int")

    def joined(acc: Column, pair: Column) -> Column:
        high, low = code(F.concat(F.substring_index(pair, ";", 1), F.lit(";"))), code(F.substring_index(pair, "&", -1))
        character = (high - 0xD800) * 1024 + low - 0xDC00 + 0x10000
        return F.replace(acc, pair, F.concat(F.lit("&#"), character.cast("string"), F.lit(";")))

    return F.aggregate(F.array_distinct(F.regexp_extract_all(text, F.lit(HIGH_HALF + LOW_HALF), F.lit(0))), text, joined)


def decode_entities(text: Column) -> Column:
    """Decode character references and named HTML entities; characters that XML forbids are removed."""
    named = F.regexp_replace(join_surrogates(number_entities(text)), f"{FORBIDDEN}|{HIGH_HALF}|{LOW_HALF}|{BEYOND}", "")
    escaped = F.regexp_replace(named, r"&(?!#[0-9]+;|#[xX][0-9a-fA-F]+;)", "&amp;")
    escaped = F.regexp_replace(F.regexp_replace(escaped, "<", "&lt;"), ">", "&gt;")
    parsed = F.from_xml(F.concat(F.lit("<t>"), escaped, F.lit("</t>")), "_VALUE string", XML_OPTIONS)
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(parsed.getField("_VALUE"), named)
    )


def strip_tags(html: Column) -> Column:
    """Remove comments, scripts, styles and tags, adding no separator."""
    no_comments = F.regexp_replace(html, r"(?s)<!--.*?-->", "")
    no_scripts = F.regexp_replace(no_comments, r"(?is)<(script|style)[\s>].*?</\1\s*>", "")
    return F.regexp_replace(no_scripts, r"(?s)<[^>]*>", "")


def html_to_text(html: Column) -> Column:
    """Text content of HTML: tags removed with no separator, entities decoded, trimmed."""
    from .text import strip_ws

    return strip_ws(decode_entities(strip_tags(html)))


def feed_timestamp(*values: Column) -> Column:
    """First parsable feed time among ``values``, in UTC as ``yyyy-MM-ddTHH:mm:ss``.

    Reads RFC 822 (weekday optional, two-digit years as 20yy, numeric offsets and the
    zone names in ``ZONE_OFFSETS``) and ISO 8601. NULL when nothing parses.
    """
    return F.coalesce(*[F.date_format(parse_feed_time(v), "yyyy-MM-dd'T'HH:mm:ss") for v in values])


def _computed_once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), 0)


def parse_feed_time(value: Column) -> Column:
    s = F.trim(value)
    s = F.regexp_replace(s, r"^[A-Za-z]{2,9},?\s+", "")
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.regexp_replace(s, r"^(?<day>\d{1,2}) (?<mon>[A-Za-z]{3})[a-z]* (?<yy>\d{2}) ", "${day} ${mon} 20${yy} ")

    def with_offset(s: Column) -> Column:
        zone = F.regexp_extract(s, r" ([A-Za-z]{1,4})$", 1)
        offset = F.try_element_at(F.create_map(*[F.lit(x) for pair in ZONE_OFFSETS for x in pair]), F.upper(zone))
        return F.when(zone != "", F.concat(F.regexp_replace(s, r" [A-Za-z]{1,4}$", ""), F.lit(" "), offset)).otherwise(s)

    rfc = _computed_once(F.regexp_replace(_computed_once(s, with_offset), r"^(\d) ", "0$1 "), lambda s: F.coalesce(
        F.try_to_timestamp(s, F.lit("dd MMM yyyy HH:mm:ss Z")),
        F.try_to_timestamp(s, F.lit("dd MMM yyyy HH:mm Z")),
        F.try_to_timestamp(s, F.lit("dd MMM yyyy HH:mm:ss")),
    ))
    iso = F.when(F.trim(value).rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(F.trim(value)))
    return F.coalesce(rfc, iso)
