"""News feeds: live-feed registry, entry splitting, bronze article rows and rejects.

Payload bodies are split into entries with one regular expression and each entry is
parsed alone with ``from_xml``. One broken entry therefore loses only itself, and
parsing runs on the executors, one payload per row, with no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import markup, text
from .tables import RAW_NEWS_COLUMNS, RAW_NEWS_SCHEMA

# An RSS item or Atom entry, skipping CDATA sections and comments at the top level.
# Inside an entry, text runs are consumed possessively and CDATA and comments are stepped
# over, so the match needs no backtracking on large bodies.
# An empty entry may close itself, and a name may carry a prefix.
ENTRY_PATTERN = (
    r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->"
    r"|(<((?:[A-Za-z_][\w.-]*+:)?(?:item|entry))(?=[\s>/])[^>]*+"
    r"(?:(?<=/)>|(?<!/)>(?:[^<]++|<!\[CDATA\[.*?\]\]>|<!--.*?-->|<(?!/\2\s*>))*+</\2\s*>))"
)

# The markup inside an Atom content element that holds elements instead of text.
CONTENT_PATTERN = r"(?s)<content(?:\s[^>]*)?(?<!/)>\s*(<(?!!).*?)\s*</content\s*>"

# One schema reads both RSS items and Atom entries: text goes to _VALUE, attributes to _name.
ENTRY_SCHEMA = (
    "title string, description string, summary string, pubDate string, published string, updated string, "
    "`dc:creator` string, `content:encoded` array<string>, content array<struct<_VALUE:string>>, "
    "link array<struct<_VALUE:string,_href:string,_rel:string>>, "
    "author array<struct<_VALUE:string,name:string>>, "
    "category array<struct<_VALUE:string,_term:string>>, _corrupt_record string"
)

# Prefixes of tags and attributes, in tags without attribute values, and prefixes that a body declares.
USED_PREFIX = r"(?:</?|\s)(?!xmlns:)([A-Za-z_][\w.-]*):[\w.-]+"
DECLARED_PREFIX = r"\sxmlns:([A-Za-z_][\w.-]*)\s*="


def active_feeds(registry: DataFrame, group_name: str = "rss_feeds") -> DataFrame:
    """Feeds of the first enabled group named ``group_name`` that have a url, defaults filled in."""
    live = registry.filter(F.col("enabled") & (F.col("group_name") == group_name))
    first = live.agg(F.min("group_pos").alias("group_pos"))
    chosen = live.join(first, "group_pos", "left_semi")
    feeds = chosen.select(F.posexplode("feeds").alias("feed_pos", "feed"))
    return feeds.filter(F.col("feed.url").isNotNull() & (F.col("feed.url") != "")).select(
        F.col("feed_pos").cast("int").alias("feed_pos"),
        F.col("feed.url").alias("url"),
        F.coalesce(F.col("feed.name"), F.lit("unknown")).alias("name"),
        F.col("feed.category").alias("category"),
        F.coalesce(F.col("feed.region"), F.lit("global")).alias("region"),
        F.coalesce(F.col("feed.countries"), F.array().cast("array<string>")).alias("countries"),
        F.col("feed.requires_user_agent").alias("requires_user_agent"),
    )


def feed_lookup(feeds: DataFrame) -> DataFrame:
    """One row per live feed url (the first listed wins), ready to join on ``feed_url``."""
    best = feeds.groupBy("url").agg(F.min(F.struct("feed_pos", "name", "region", "countries")).alias("f"))
    return best.select(
        F.col("url").alias("feed_url"),
        F.col("f.name").alias("feed_name"),
        F.col("f.region").alias("feed_region"),
        F.col("f.countries").alias("feed_countries"),
    )


def split_entries(body: Column) -> Column:
    """Array of the body's items or entries, in document order."""
    found = F.regexp_extract_all(body, F.lit(ENTRY_PATTERN), F.lit(1))
    return F.filter(found, lambda e: e != "")


def spread(payloads: DataFrame) -> DataFrame:
    """Payloads dealt out evenly over all shuffle partitions.

    Bodies are small when compressed but take long to parse: partitions sized by their bytes
    would leave most of a cluster idle.
    """
    return payloads.repartition(int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def entries_of(payloads: DataFrame) -> DataFrame:
    """One row per item or entry of each payload (payload columns kept), with its 0-based position.

    Payloads with no entry keep one row with NULL ``entry_pos`` and ``entry_xml``. The prefixes
    that a body declares are read before the split, so once per payload and not once per entry.
    """
    declared = F.array_distinct(F.regexp_extract_all("body", F.lit(DECLARED_PREFIX), F.lit(1)))
    exploded = spread(payloads).withColumn("declared_prefixes", declared).select(
        *[c for c in payloads.columns if c != "body"], "declared_prefixes",
        F.posexplode_outer(split_entries(F.col("body"))).alias("entry_pos", "entry_xml"),
    )
    return exploded.withColumn("entry_pos", F.col("entry_pos").cast("int"))


def plain_names(entry_xml: Column) -> Column:
    """An entry whose own tag has a prefix, with that prefix taken off all tags."""
    prefix = F.regexp_extract(entry_xml, r"^<([\w.-]+:)", 1)
    opened = F.replace(entry_xml, F.concat(F.lit("<"), prefix), F.lit("<"))
    return F.when(prefix == "", entry_xml).otherwise(F.replace(opened, F.concat(F.lit("</"), prefix), F.lit("</")))


def parse_entry(entry_xml: Column) -> Column:
    """Entry fields as a struct; ``_corrupt_record`` is set when the entry is not well-formed XML."""
    return F.from_xml(plain_names(entry_xml), ENTRY_SCHEMA, markup.XML_OPTIONS)


def well_formed(p: str = "_p") -> Column:
    """True for a parsed entry that is well-formed and uses only prefixes that its body declares."""
    markup_only = F.regexp_replace("entry_xml", r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->", "")
    tags = F.array_join(F.regexp_extract_all(markup_only, F.lit(r"<[^<>]*>"), F.lit(0)), "")
    used = F.regexp_extract_all(F.regexp_replace(tags, r"\"[^\"]*\"|'[^']*'", "''"), F.lit(USED_PREFIX), F.lit(1))
    own = F.regexp_extract_all("entry_xml", F.lit(DECLARED_PREFIX), F.lit(1))
    known = F.concat("declared_prefixes", own, F.array(F.lit("xml")))
    return F.col(f"{p}._corrupt_record").isNull() & (F.size(F.array_except(used, known)) == 0)


def live_payloads(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Payloads of live feeds, with the feed's name, region and countries."""
    return payloads.join(feed_lookup(active_feeds(registry)), "feed_url", "inner")


def feed_entries(payloads: DataFrame, registry: DataFrame, limit: int | None = None) -> DataFrame:
    """Items and entries of live-feed payloads, with a well-formedness flag; optionally the first ``limit``."""
    entries = entries_of(live_payloads(payloads, registry)).filter(F.col("entry_pos").isNotNull())
    if limit:
        entries = entries.filter(F.col("entry_pos") < limit)
    parsed = entries.withColumn("_p", parse_entry(F.col("entry_xml")))
    return parsed.select(
        "payload_id", "entry_pos", F.col("feed_name").alias("source"), "entry_xml",
        well_formed().alias("well_formed"),
    )


def _first_nonempty(arr: Column, field: str) -> Column:
    return F.get(F.filter(arr, lambda x: x.getField(field).isNotNull()), 0).getField(field)


def _ingestion_fields(fetched_at: Column) -> list[Column]:
    ts = F.date_format(fetched_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return [ts.alias("ingestion_timestamp"), F.substring(ts, 1, 10).alias("ingestion_date")]


def article_fields(p: str = "_p") -> list[Column]:
    """The bronze article columns drawn from a parsed entry struct ``p``."""
    e = F.col(p)
    atom_link = F.get(
        F.filter(e.getField("link"), lambda x: x.getField("_href").isNotNull()
                 & (x.getField("_rel").isNull() | (x.getField("_rel") == "alternate"))),
        0,
    ).getField("_href")
    rss_link = _first_nonempty(e.getField("link"), "_VALUE")
    url = F.coalesce(rss_link, atom_link, F.lit(""))
    description = F.coalesce(e.getField("description"), e.getField("summary"), F.lit(""))
    content = F.coalesce(
        F.get(e.getField("content:encoded"), 0),
        _first_nonempty(e.getField("content"), "_VALUE"),
        F.nullif(F.regexp_extract(plain_names(F.col("entry_xml")), CONTENT_PATTERN, 1), F.lit("")),
        description,
    )
    author = F.coalesce(
        _first_nonempty(e.getField("author"), "_VALUE"),
        e.getField("dc:creator"),
        _first_nonempty(e.getField("author"), "name"),
        F.lit(""),
    )
    categories = F.filter(
        F.transform(e.getField("category"), lambda c: F.coalesce(c.getField("_VALUE"), c.getField("_term"))),
        lambda c: c.isNotNull() & (c != ""),
    )
    published = markup.feed_timestamp(
        F.coalesce(e.getField("pubDate"), e.getField("published")), e.getField("updated")
    )
    return [
        text.url_id(url).alias("article_id"),
        F.coalesce(e.getField("title"), F.lit("")).alias("title"),
        description.alias("description"),
        content.alias("content"),
        url.alias("url"),
        author.alias("author"),
        published.alias("published_date"),
        F.coalesce(categories, F.array().cast("array<string>")).alias("categories"),
    ]


def bronze_articles(payloads: DataFrame, registry: DataFrame, limit: int | None = None) -> DataFrame:
    """One bronze article per well-formed entry of a live-feed payload (13 columns)."""
    entries = entries_of(live_payloads(payloads, registry)).filter(F.col("entry_pos").isNotNull())
    if limit:
        entries = entries.filter(F.col("entry_pos") < limit)
    parsed = entries.withColumn("_p", parse_entry(F.col("entry_xml"))).filter(well_formed())
    rows = parsed.select(
        *article_fields(),
        F.col("feed_name").alias("source"),
        F.col("feed_region").alias("region"),
        F.col("feed_countries").alias("country_codes"),
        *_ingestion_fields(F.col("fetched_at")),
        "payload_id", "entry_pos", "fetched_at",
    )
    return rows


def parsed_entries(payloads: DataFrame, registry: DataFrame, limit: int | None = None) -> DataFrame:
    """Every entry of every live-feed payload, parsed once, with its outcome.

    ``outcome`` is 'loaded' for a well-formed entry, 'entry' for a malformed one and
    'empty' for a payload with no entry; article columns are filled for loaded rows. The first
    entry beyond ``limit`` stands as 'later', which shows that its payload has more to load.
    Rows and rejects both derive from this one parse.
    """
    entries = entries_of(live_payloads(payloads, registry))
    if limit:
        entries = entries.filter(F.col("entry_pos").isNull() | (F.col("entry_pos") <= limit))
    later = F.coalesce(F.col("entry_pos") >= limit, F.lit(False)) if limit else F.lit(False)
    parsed = entries.withColumn("_p", F.when(F.col("entry_xml").isNotNull() & ~later, parse_entry(F.col("entry_xml"))))
    outcome = (
        F.when(F.col("entry_pos").isNull(), "empty")
        .when(later, "later")
        .when(~well_formed(), "entry")
        .otherwise("loaded")
    )
    return parsed.select(
        *article_fields(),
        F.col("feed_name").alias("source"),
        F.col("feed_region").alias("region"),
        F.col("feed_countries").alias("country_codes"),
        *_ingestion_fields(F.col("fetched_at")),
        "payload_id", "entry_pos", "fetched_at", outcome.alias("outcome"),
    )


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """The bronze rows of ``parsed_entries``."""
    return parsed.filter(F.col("outcome") == "loaded")


def rejected_units(parsed: DataFrame) -> DataFrame:
    """The rejects of ``parsed_entries``: malformed entries and empty payloads, with a reason."""
    return parsed.filter(F.col("outcome").isin("entry", "empty")).select(
        "payload_id", "entry_pos", F.col("outcome").alias("kind"),
        F.when(F.col("outcome") == "empty", "feed has no item or entry").otherwise(
            "entry is not well-formed XML"
        ).alias("reason"),
        "source", "ingestion_date",
    )


def to_bronze(rows: DataFrame) -> DataFrame:
    """Exactly the 13 bronze article columns."""
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW_NEWS_SCHEMA.fields]).select(*RAW_NEWS_COLUMNS)


def feed_rejects(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Malformed entries and empty bodies of live-feed payloads, with a reason."""
    return rejected_units(parsed_entries(payloads, registry))


def repair_markup(entry_xml: Column) -> Column:
    """Repair the usual feed breakage the way lenient feed readers do.

    Named HTML entities become numeric references, stray ampersands are escaped, and a
    text-only element closed by a mistyped end tag is closed by its own name.
    """
    fixed = markup.number_entities(entry_xml)
    fixed = F.regexp_replace(fixed, r"&(?!#[0-9]+;|#[xX][0-9a-fA-F]+;|[A-Za-z][A-Za-z0-9]*;)", "&amp;")
    fixed = F.regexp_replace(fixed, r"&(?!#|amp;|lt;|gt;|quot;|apos;)([A-Za-z][A-Za-z0-9]*);", "&amp;$1;")
    return F.regexp_replace(
        fixed,
        r"<([A-Za-z][\w:.-]*+)([^<>]*)>([^<]*)</(?!\1[\s>])[A-Za-z][\w:.-]*+\s*>",
        "<$1$2>$3</$1>",
    )


def lenient_articles(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Bronze article rows of every entry of a live-feed payload, repairing malformed ones.

    Well-formed entries load as in ``bronze_articles``; a malformed entry is repaired
    with ``repair_markup`` and loads when the result can be read, even with prefixes that
    nothing declares, flagged ``repaired``. Entries that stay broken are left out.
    """
    entries = entries_of(live_payloads(payloads, registry)).filter(F.col("entry_pos").isNotNull())
    first = entries.withColumn("_p", parse_entry(F.col("entry_xml")))
    broken = first.filter(~well_formed()).withColumn(
        "_p", parse_entry(repair_markup(F.col("entry_xml")))
    )
    parsed = first.filter(well_formed()).withColumn("repaired", F.lit(False)).unionByName(
        broken.filter("_p._corrupt_record IS NULL").withColumn("repaired", F.lit(True))
    )
    return parsed.select(
        *article_fields(),
        F.col("feed_name").alias("source"),
        F.col("feed_region").alias("region"),
        F.col("feed_countries").alias("country_codes"),
        *_ingestion_fields(F.col("fetched_at")),
        "repaired",
    ).select(*RAW_NEWS_COLUMNS, "repaired")
