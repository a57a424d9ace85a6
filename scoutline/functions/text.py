"""Text rules as native Spark expressions.

Every function maps Columns to a Column, so rules run inside whole-stage code
generation and never leave the JVM. Keyword hits are plain substring tests on
lower-cased text (see ``rules``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import rules

# Unicode white space as str.split() sees it: White_Space plus the four separator controls.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _or(columns: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, columns)


def has_any(text: Column, keywords: list[str]) -> Column:
    """True when any keyword is a substring of ``text`` (already lower-cased)."""
    return _or([text.contains(k) for k in keywords])


# Rules over a named column are built as one SQL expression: a single call to the JVM
# instead of one per keyword, which keeps plan construction fast for large rule sets.


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def has_any_sql(text_sql: str, keywords: list[str]) -> str:
    """``has_any`` as SQL; a keyword that holds another one is left out, since the shorter one hits too."""
    needed = [k for k in keywords if not any(other != k and other in k for other in keywords)]
    return "(" + " OR ".join(f"contains({text_sql}, {sql_string(k)})" for k in needed) + ")"


def _labels_sql(hits: list[tuple[str, str]]) -> str:
    cases = ", ".join(f"CASE WHEN {cond} THEN {sql_string(label)} END" for label, cond in hits)
    return f"array_compact(array({cases}))"


def joined_lower(*parts: Column) -> Column:
    """Lower-cased parts joined by one space, NULL read as ''."""
    return F.lower(F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts]))


def article_text(title: Column, description: Column, content: Column) -> Column:
    """Lower-cased non-NULL parts joined by one space; the text funding rules read."""
    return F.lower(F.concat_ws(" ", title, description, content))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def funding_round(text: Column) -> Column:
    """Round label of lower-cased article text; the first pattern that matches decides."""
    branch = None
    for pattern, label in rules.ROUND_PATTERNS:
        if label is None:
            hit = F.regexp_extract(text, pattern, 1)
            cond, value = hit != "", F.upper(hit)
        else:
            cond, value = text.contains(pattern), F.lit(label)
        branch = F.when(cond, value) if branch is None else branch.when(cond, value)
    return branch


def funding_amount(text: Column) -> Column:
    """Amount in dollars of lower-cased article text: number times unit of the first matching pattern."""
    candidates = [
        _nonempty(F.regexp_extract(text, pattern, 1)).try_cast("double") * F.lit(unit)
        for pattern, unit in rules.AMOUNT_PATTERNS
    ]
    return F.coalesce(*candidates)


def label_array(hits: list[tuple[str, Column]]) -> Column:
    """Labels whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(label)) for label, cond in hits]))


def article_categories(title: Column, description: Column) -> Column:
    """News topics of an article, or ['general'] when none hits."""
    return topics_of(joined_lower(title, description))


def topics_of(text: Column | str) -> Column:
    """News topics of already lower-cased title-and-description text (a Column or a column name)."""
    if isinstance(text, str):
        hits = {label: has_any_sql(_name(text), kws) for label, kws in rules.ARTICLE_TOPICS}
        hits["hiring"] = f"({hits['hiring']} AND NOT {hits['layoffs']})"
        labels = _labels_sql([(label, hits[label]) for label, _ in rules.ARTICLE_TOPICS])
        return F.expr(f"coalesce(nullif({labels}, array()), array({sql_string(rules.TOPIC_FALLBACK)}))")
    hit = {label: has_any(text, kws) for label, kws in rules.ARTICLE_TOPICS}
    hit["hiring"] = hit["hiring"] & ~hit["layoffs"]
    labels = label_array([(label, hit[label]) for label, _ in rules.ARTICLE_TOPICS])
    return F.when(F.size(labels) > 0, labels).otherwise(F.array(F.lit(rules.TOPIC_FALLBACK)))


def mentioned_companies(title: Column) -> Column:
    """Up to five candidate company names: capitalised words, joined to the next one when it qualifies too."""
    words = F.filter(F.split(F.coalesce(title, F.lit("")), WHITESPACE_RUN), lambda w: w != "")

    def qualifies(w: Column) -> Column:
        return (F.length(w) > 1) & w.rlike(r"^\p{IsUppercase}")

    candidates = F.transform(
        words,
        lambda w, i: F.when(
            qualifies(w),
            F.when(qualifies(F.get(words, i + 1)), F.concat_ws(" ", w, F.get(words, i + 1))).otherwise(w),
        ),
    )
    stop = F.array(*[F.lit(s) for s in rules.COMPANY_STOP_WORDS])
    kept = F.filter(candidates, lambda c: c.isNotNull() & ~F.array_contains(stop, c))
    return F.slice(F.array_distinct(kept), 1, rules.MAX_COMPANIES)


def opportunity_signals(title: Column, description: Column, content: Column) -> Column:
    """Hiring-opportunity signals of an article; [] when none hits."""
    return signals_of(joined_lower(title, description, content))


def signals_of(text: Column | str) -> Column:
    """Hiring-opportunity signals of already lower-cased article text (a Column or a column name)."""
    if isinstance(text, str):
        return F.expr(_labels_sql([(label, has_any_sql(_name(text), kws)) for label, kws, _ in rules.OPPORTUNITY_SIGNALS]))
    return label_array([(label, has_any(text, kws)) for label, kws, _ in rules.OPPORTUNITY_SIGNALS])


def opportunity_score(signals: Column) -> Column:
    """Sum of the weights of the signals present, 0 to 19."""
    return reduce(
        lambda a, b: a + b,
        [F.when(F.array_contains(signals, label), F.lit(w)).otherwise(F.lit(0))
         for label, _, w in rules.OPPORTUNITY_SIGNALS],
    ).cast("int")


def job_categories(title: Column, description: Column) -> Column:
    """Role families of a posting; ['other'] when none hits, [] for an empty title."""
    scopes = {"title": F.lower(title), "title_description": joined_lower(title, description)}
    labels = label_array([(label, has_any(scopes[scope], kws)) for label, scope, kws in rules.JOB_FAMILIES])
    return (
        F.when(title.isNull() | (title == ""), F.array().cast("array<string>"))
        .when(F.size(labels) > 0, labels)
        .otherwise(F.array(F.lit(rules.JOB_FAMILY_FALLBACK)))
    )


def _first_label(text: Column, table: list, fallback: str) -> Column:
    branch = None
    for entry in table:
        label, kws = entry[0], entry[1]
        cond = has_any(text, kws)
        branch = F.when(cond, F.lit(label)) if branch is None else branch.when(cond, F.lit(label))
    return branch.otherwise(F.lit(fallback))


def seniority_level(title: Column) -> Column:
    """First matching seniority level of a job title."""
    ranked = _first_label(F.lower(title), rules.SENIORITY_LEVELS, rules.SENIORITY_FALLBACK)
    return F.when(title.isNull() | (title == ""), F.lit(rules.SENIORITY_EMPTY)).otherwise(ranked)


def seniority_base(level: Column) -> Column:
    """Base relevance of a seniority level."""
    branch = None
    for label, _, base in rules.SENIORITY_LEVELS:
        cond = level == label
        branch = F.when(cond, F.lit(base)) if branch is None else branch.when(cond, F.lit(base))
    return branch.otherwise(F.lit(rules.SENIORITY_FALLBACK_BASE))


def job_region(location: Column) -> Column:
    """First matching target region of a job location."""
    ranked = _first_label(F.lower(location), rules.JOB_REGIONS, rules.JOB_REGION_FALLBACK)
    return F.when(location.isNull() | (location == ""), F.lit(rules.JOB_REGION_EMPTY)).otherwise(ranked)


def relevance_score(level: Column, region: Column, categories: Column) -> Column:
    """Seniority base, plus a boost for a target region and one for more than one role family."""
    return (
        seniority_base(level)
        + F.when(region.isin(*rules.TARGET_JOB_REGIONS), F.lit(rules.TARGET_REGION_BOOST)).otherwise(F.lit(0))
        + F.when(F.size(categories) > 1, F.lit(rules.MULTI_FAMILY_BOOST)).otherwise(F.lit(0))
    ).cast("int")


def salary_range(description: Column, salary: Column) -> Column:
    """Whole match, in its original spelling, of the first salary-range pattern that matches."""
    text = F.concat_ws(" ", F.coalesce(description, F.lit("")), F.coalesce(salary, F.lit("")))
    return F.coalesce(*[_nonempty(F.regexp_extract(text, p, 0)) for p in rules.SALARY_PATTERNS])


def salary_token(summary: Column) -> Column:
    """First case-sensitive '$' token of digits, commas, 'k' and '-'."""
    return _nonempty(F.regexp_extract(summary, rules.SALARY_TOKEN_PATTERN, 0))


def url_id(url: Column) -> Column:
    """Hex MD5 of the url's UTF-8 bytes; a missing url hashes ''."""
    return F.md5(F.coalesce(url, F.lit("")))


def strip_query(url: Column) -> Column:
    """Text before the first '?'."""
    return F.substring_index(url, "?", 1)


def truncate_text(text: Column, n: int = 1000) -> Column:
    """First n characters."""
    return F.substring(text, 1, n)


def title_slug(title: Column) -> Column:
    """Lower case with each space replaced by '-'."""
    return F.replace(F.lower(title), F.lit(" "), F.lit("-"))


def careers_link(company: Column, prefix: str = rules.CAREERS_SEARCH_PREFIX) -> Column:
    """Search link: prefix, the company with spaces as '+', then '+careers'. No other encoding."""
    return F.concat(F.lit(prefix), F.replace(company, F.lit(" "), F.lit("+")), F.lit("+careers"))


def job_rules(title: str, description: str, location: str, salary: str) -> list[Column]:
    """Role families, seniority, region and salary range of named job columns, as four columns.

    The same rules as ``job_categories``, ``seniority_level``, ``job_region`` and
    ``salary_range``, each built as one SQL expression.
    """
    t, d, loc = _name(title), _name(description), _name(location)
    lower_title = f"lower({t})"
    both = f"lower(concat_ws(' ', coalesce({t}, ''), coalesce({d}, '')))"
    scopes = {"title": lower_title, "title_description": both}
    families = _labels_sql([(label, has_any_sql(scopes[scope], kws)) for label, scope, kws in rules.JOB_FAMILIES])
    categories = (
        f"CASE WHEN {t} IS NULL OR {t} = '' THEN CAST(array() AS array<string>) "
        f"ELSE coalesce(nullif({families}, array()), array({sql_string(rules.JOB_FAMILY_FALLBACK)})) END"
    )

    def first(text_sql: str, table: list, fallback: str, empty: str, raw: str) -> str:
        branches = " ".join(f"WHEN {has_any_sql(text_sql, e[1])} THEN {sql_string(e[0])}" for e in table)
        return (f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN {sql_string(empty)} "
                f"ELSE CASE {branches} ELSE {sql_string(fallback)} END END")

    level = first(lower_title, rules.SENIORITY_LEVELS, rules.SENIORITY_FALLBACK, rules.SENIORITY_EMPTY, t)
    region = first(f"lower({loc})", rules.JOB_REGIONS, rules.JOB_REGION_FALLBACK, rules.JOB_REGION_EMPTY, loc)
    return [
        F.expr(categories).alias("job_categories"),
        F.expr(level).alias("seniority_level"),
        F.expr(region).alias("region"),
        salary_range(F.col(description), F.col(salary)).alias("salary_range"),
    ]


def funding_round_of(text: str) -> Column:
    """``funding_round`` over a named lower-cased text column, as one expression."""
    t = _name(text)
    branches = []
    for pattern, label in rules.ROUND_PATTERNS:
        if label is None:
            hit = f"regexp_extract({t}, {sql_string(pattern)}, 1)"
            branches.append(f"WHEN {hit} <> '' THEN upper({hit})")
        else:
            branches.append(f"WHEN contains({t}, {sql_string(pattern)}) THEN {sql_string(label)}")
    return F.expr("CASE " + " ".join(branches) + " END")


def funding_amount_of(text: str) -> Column:
    """``funding_amount`` over a named lower-cased text column, as one expression.

    A pattern is only tried on texts that hold its currency sign and unit, which is much faster to test.
    """
    t = _name(text)

    def possible(pattern: str) -> str:
        units = ["billion", "bn"] if "billion" in pattern else ["m"]
        return has_any_sql(t, units) + (f" AND contains({t}, '$')" if r"\$" in pattern else "")

    parts = [
        f"CASE WHEN {possible(pattern)} THEN "
        f"try_cast(nullif(regexp_extract({t}, {sql_string(pattern)}, 1), '') AS DOUBLE) * CAST({unit!r} AS DOUBLE) END"
        for pattern, unit in rules.AMOUNT_PATTERNS
    ]
    return F.expr("coalesce(" + ", ".join(parts) + ")")


def words_of(title: Column) -> Column:
    """The headline split on runs of Unicode white space, empty pieces dropped."""
    return F.filter(F.split(F.coalesce(title, F.lit("")), WHITESPACE_RUN), lambda w: w != "")


def companies_of(words: str) -> Column:
    """``mentioned_companies`` over a named column of headline words, as one expression."""
    w = _name(words)
    uppercase = sql_string(r"^\p{IsUppercase}")

    def qualifies(x: str) -> str:
        return f"(length({x}) > 1 AND {x} RLIKE {uppercase})"

    nxt = f"get({w}, i + 1)"
    candidates = (
        f"transform({w}, (x, i) -> CASE WHEN {qualifies('x')} THEN "
        f"CASE WHEN {qualifies(nxt)} THEN concat_ws(' ', x, {nxt}) ELSE x END END)"
    )
    stop = "array(" + ", ".join(sql_string(s) for s in rules.COMPANY_STOP_WORDS) + ")"
    kept = f"filter({candidates}, c -> c IS NOT NULL AND NOT array_contains({stop}, c))"
    return F.expr(f"slice(array_distinct({kept}), 1, {rules.MAX_COMPANIES})")
