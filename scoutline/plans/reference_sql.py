"""Reference SQL (DuckDB) for the enrichment rules, marts, dashboards, lead lists and job layer.

Each constant is a complete DuckDB query over the input tables registered as views
under their own names (``raw_news_articles``, ``raw_job_postings``). The rules are
written a second time here, as SQL, from the same rule data, so tests can compare the
Spark plans with an independent implementation. ``as_of`` is the latest ingestion
date of the bronze articles, as in the Spark jobs.

Numbers are rounded through DECIMAL so that halves round away from zero on the
value's decimal form, as Spark's ``round`` does.
"""

from __future__ import annotations

from ..functions import rules

# Unicode white space as a RE2 class (RE2's \s is ASCII-only).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _any(text: str, keywords: list[str]) -> str:
    return "(" + " OR ".join(f"contains({text}, {_q(k)})" for k in keywords) + ")"


def _labels(pairs: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN {_q(label)} END" for label, cond in pairs)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _round(expr: str, places: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {places}) AS DOUBLE)"


def _topics() -> str:
    t = "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"
    hits = {label: _any(t, kws) for label, kws in rules.ARTICLE_TOPICS}
    hits["hiring"] = f"({hits['hiring']} AND NOT {hits['layoffs']})"
    labels = _labels([(label, hits[label]) for label, _ in rules.ARTICLE_TOPICS])
    return f"CASE WHEN len({labels}) > 0 THEN {labels} ELSE ['{rules.TOPIC_FALLBACK}'] END"


def _round_label() -> str:
    t = "full_text"
    return (
        f"CASE WHEN regexp_extract({t}, 'series ([a-f])', 1) <> '' THEN upper(regexp_extract({t}, 'series ([a-f])', 1))"
        f" WHEN contains({t}, 'seed round') THEN 'SEED' WHEN contains({t}, 'pre-seed') THEN 'PRE-SEED'"
        f" WHEN contains({t}, 'ipo') THEN 'IPO'"
        f" WHEN regexp_extract({t}, '(acquisition|acquired)', 1) <> ''"
        f" THEN upper(regexp_extract({t}, '(acquisition|acquired)', 1)) END"
    )


def _amount() -> str:
    parts = []
    for pattern, unit in rules.AMOUNT_PATTERNS:
        re2 = pattern.replace("(?U)", "")
        parts.append(f"TRY_CAST(NULLIF(regexp_extract(full_text, {_q(re2)}, 1), '') AS DOUBLE) * {unit!r}")
    return "coalesce(" + ", ".join(parts) + ")"


def _companies() -> str:
    words = f"list_filter(regexp_split_to_array(coalesce(title, ''), '{_WS}+'), lambda x: x <> '')"
    qual = "(length({w}) > 1 AND regexp_matches({w}, '^\\p{{Lu}}'))"
    stop = "[" + ", ".join(_q(s) for s in rules.COMPANY_STOP_WORDS) + "]"
    cand = (
        f"list_transform(words, lambda w, i: CASE WHEN {qual.format(w='w')} THEN "
        f"CASE WHEN {qual.format(w='words[i + 1]')} THEN w || ' ' || words[i + 1] ELSE w END END)"
    )
    kept = f"list_filter({cand}, lambda c: c IS NOT NULL AND NOT list_contains({stop}, c))"
    first = "list_filter(kept, lambda c, i: list_position(kept, c) = i)"
    return (
        f"(SELECT list_slice({first}, 1, {rules.MAX_COMPANIES}) "
        f"FROM (SELECT {kept} AS kept FROM (SELECT {words} AS words)))"
    )


def _signals() -> str:
    t = "lower(coalesce(title, '') || ' ' || coalesce(description, '') || ' ' || coalesce(content, ''))"
    return _labels([(label, _any(t, kws)) for label, kws, _ in rules.OPPORTUNITY_SIGNALS])


def _score() -> str:
    return " + ".join(
        f"CASE WHEN list_contains(opportunity_signals, {_q(label)}) THEN {w} ELSE 0 END"
        for label, _, w in rules.OPPORTUNITY_SIGNALS
    )


AS_OF = "(SELECT CAST(max(ingestion_date) AS DATE) FROM raw_news_articles)"

SILVER_ARTICLES = f"""
silver AS (
    SELECT *, funding_round IS NOT NULL AS has_funding,
           list_contains(article_categories, 'acquisition') AS has_acquisition,
           list_contains(article_categories, 'layoffs') AS is_layoff,
           list_contains(article_categories, 'hiring') AS is_hiring
    FROM (
        SELECT r.*, {_round_label()} AS funding_round, {_amount()} AS funding_amount_usd,
               {_topics()} AS article_categories, {_companies()} AS mentioned_companies
        FROM (SELECT *, lower(concat_ws(' ', title, description, content)) AS full_text FROM raw_news_articles) r
    )
)"""

SCORED = f"""
scored AS (
    SELECT *, CAST(len(opportunity_signals) AS INTEGER) AS signal_count,
           list_contains(opportunity_signals, 'fresh_funding') AS has_fresh_funding,
           list_contains(opportunity_signals, 'regional_expansion') AS has_expansion,
           list_contains(opportunity_signals, 'leadership_change') AS has_leadership_change,
           list_contains(opportunity_signals, 'aggressive_hiring') AS has_aggressive_hiring,
           list_contains(opportunity_signals, 'tech_transformation') AS has_tech_transformation,
           CAST({_score()} AS INTEGER) AS opportunity_score
    FROM (SELECT *, {_signals()} AS opportunity_signals FROM silver)
)"""

TRACKER = f"""
tracker AS (
    SELECT article_id, title, source, region, funding_round, funding_amount_usd, mentioned_companies,
           published_date, url, ingestion_date, {_round("funding_amount_usd / 1e6", 2)} AS funding_amount_millions
    FROM silver WHERE has_funding
)"""

DAILY = """
daily AS (
    SELECT ingestion_date, region, source, count(*)::BIGINT AS total_articles,
           count_if(has_funding)::BIGINT AS funding_articles, count_if(has_acquisition)::BIGINT AS acquisition_articles,
           count_if(is_layoff)::BIGINT AS layoff_articles, count_if(is_hiring)::BIGINT AS hiring_articles,
           sum(funding_amount_usd) AS total_funding_usd,
           coalesce(list_sort(list_distinct(list(funding_round) FILTER (WHERE funding_round IS NOT NULL))), [])
               AS funding_rounds_seen,
           CAST(""" + AS_OF + """ + 1 AS TIMESTAMP) AS processed_at
    FROM silver GROUP BY ingestion_date, region, source
)"""

TRENDS = f"""
trends AS (
    SELECT *, {_round("total_funding_usd / 1e9", 2)} AS total_funding_billions,
           {_round("total_funding_usd / NULLIF(funding_count, 0) / 1e6", 2)} AS avg_funding_per_deal_millions
    FROM (
        SELECT region, count(*)::BIGINT AS total_articles, count_if(has_funding)::BIGINT AS funding_count,
               sum(funding_amount_usd) AS total_funding_usd, count_if(has_acquisition)::BIGINT AS acquisition_count,
               count_if(is_layoff)::BIGINT AS layoff_count, count_if(is_hiring)::BIGINT AS hiring_count,
               count(DISTINCT source)::BIGINT AS source_count, max(ingestion_date) AS latest_data_date
        FROM silver GROUP BY region
    )
)"""

MENTIONS = """
mentions AS (
    SELECT company, region, count(*)::BIGINT AS mention_count, count_if(has_funding)::BIGINT AS funding_mentions,
           count_if(has_acquisition)::BIGINT AS acquisition_mentions, list_sort(list_distinct(list(source))) AS sources,
           max(ingestion_date) AS last_mentioned
    FROM (SELECT unnest(mentioned_companies) AS company, region, has_funding, has_acquisition, source, ingestion_date
          FROM silver)
    GROUP BY company, region HAVING count(*) >= 2
)"""

CATEGORIES = """
categories AS (
    SELECT category, region, count(*)::BIGINT AS article_count, count(DISTINCT source)::BIGINT AS source_count,
           max(ingestion_date) AS latest_date
    FROM (SELECT unnest(article_categories) AS category, region, source, ingestion_date FROM silver)
    GROUP BY category, region
)"""

OPPORTUNITIES = """
opps AS (
    SELECT article_id, title, source, region, opportunity_signals, opportunity_score, funding_round,
           funding_amount_usd, mentioned_companies, published_date, url, has_fresh_funding, has_expansion,
           has_leadership_change, has_aggressive_hiring, has_tech_transformation, ingestion_date
    FROM scored WHERE signal_count >= 2 AND opportunity_score >= 5
)"""

LEADS = """
leads AS (
    SELECT company, region, count(*)::BIGINT AS mention_count, count_if(has_fresh_funding)::BIGINT AS funding_signals,
           count_if(has_expansion)::BIGINT AS expansion_signals,
           count_if(has_leadership_change)::BIGINT AS leadership_signals,
           max(funding_round) AS latest_funding_round, max(funding_amount_usd) AS latest_funding_amount,
           max(published_date) AS last_mentioned, list_sort(flatten(list(opportunity_signals))) AS all_signals,
           (count_if(has_fresh_funding) + count_if(has_expansion) + count_if(has_leadership_change))::BIGINT
               AS total_signals
    FROM (SELECT unnest(mentioned_companies) AS company, * EXCLUDE (mentioned_companies) FROM scored)
    GROUP BY company, region
    HAVING count_if(has_fresh_funding) + count_if(has_expansion) + count_if(has_leadership_change) >= 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


NEWS = (SILVER_ARTICLES,)
SCORING = (SILVER_ARTICLES, SCORED)

GOLD_DAILY_ACTIVITY = _with(*NEWS, DAILY) + "SELECT * FROM daily"
GOLD_FUNDING_TRACKER = _with(*NEWS, TRACKER) + "SELECT * FROM tracker"
GOLD_REGIONAL_TRENDS = _with(*NEWS, TRENDS) + "SELECT * FROM trends"
GOLD_COMPANY_MENTIONS = _with(*NEWS, MENTIONS) + "SELECT * FROM mentions"
GOLD_CATEGORY_ANALYSIS = _with(*NEWS, CATEGORIES) + "SELECT * FROM categories"
GOLD_CTO_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + "SELECT * FROM opps"
GOLD_COMPANY_LEADS = _with(*SCORING, LEADS) + "SELECT * FROM leads"

FUNDING_ROUND = _with("t AS (SELECT DISTINCT title, description, content FROM raw_news_articles)") + (
    f"SELECT title, description, content, {_round_label()} AS funding_round "
    "FROM (SELECT *, lower(concat_ws(' ', title, description, content)) AS full_text FROM t)"
)
FUNDING_AMOUNT = _with("t AS (SELECT DISTINCT title, description, content FROM raw_news_articles)") + (
    f"SELECT title, description, content, {_amount()} AS funding_amount_usd "
    "FROM (SELECT *, lower(concat_ws(' ', title, description, content)) AS full_text FROM t)"
)
ARTICLE_CATEGORIES = (
    f"SELECT title, description, {_topics()} AS article_categories "
    "FROM (SELECT DISTINCT title, description FROM raw_news_articles)"
)
MENTIONED_COMPANIES = (
    f"SELECT title, {_companies()} AS mentioned_companies FROM (SELECT DISTINCT title FROM raw_news_articles)"
)
OPPORTUNITY_SIGNALS = (
    f"SELECT title, description, content, {_signals()} AS opportunity_signals "
    "FROM (SELECT DISTINCT title, description, content FROM raw_news_articles)"
)

REGIONAL_OVERVIEW = _with(*NEWS, TRENDS) + (
    "SELECT region, total_articles, funding_count, total_funding_billions, acquisition_count, layoff_count, "
    f"hiring_count, {_round('100.0 * funding_count / total_articles', 1)} AS funding_percentage FROM trends"
)
DAILY_ACTIVITY_TREND = _with(*NEWS, DAILY) + (
    "SELECT ingestion_date, region, sum(total_articles)::BIGINT AS articles, "
    "sum(funding_articles)::BIGINT AS funding_news, sum(acquisition_articles)::BIGINT AS acquisitions, "
    "sum(total_funding_usd) / 1e6 AS total_funding_millions FROM daily GROUP BY ingestion_date, region"
)
SOURCE_PERFORMANCE = _with(*NEWS, DAILY) + (
    "SELECT source, region, sum(total_articles)::BIGINT AS total_articles, "
    "sum(funding_articles)::BIGINT AS funding_articles, sum(acquisition_articles)::BIGINT AS acquisition_articles, "
    "max(ingestion_date) AS latest_data FROM daily GROUP BY source, region"
)
HIRING_VS_LAYOFFS = _with(*NEWS, DAILY) + (
    "SELECT ingestion_date, region, sum(hiring_articles)::BIGINT AS hiring_news, "
    "sum(layoff_articles)::BIGINT AS layoff_news, "
    "(sum(hiring_articles) - sum(layoff_articles))::BIGINT AS net_hiring_sentiment FROM daily GROUP BY ALL"
)
CATEGORY_BREAKDOWN = _with(*NEWS, CATEGORIES) + (
    "SELECT category, region, article_count, "
    f"{_round('100.0 * article_count / sum(article_count) OVER (PARTITION BY region)', 1)} AS pct_of_region "
    "FROM categories"
)
FUNDING_BY_ROUND = _with(*NEWS, TRACKER) + (
    "SELECT funding_round, region, count(*)::BIGINT AS deal_count, sum(funding_amount_millions) AS total_millions, "
    f"{_round('avg(funding_amount_millions)', 2)} AS avg_deal_size_millions FROM tracker GROUP BY ALL"
)
WEEKLY_SUMMARY = _with(*NEWS) + (
    "SELECT region, total_articles, funding_count, acquisition_count, "
    f"{_round('m', 2)} AS funding_millions, {_round('m / NULLIF(funding_count, 0)', 2)} AS avg_deal_size_millions "
    "FROM (SELECT region, count(*)::BIGINT AS total_articles, count_if(has_funding)::BIGINT AS funding_count, "
    "count_if(has_acquisition)::BIGINT AS acquisition_count, sum(funding_amount_usd) / 1e6 AS m FROM silver "
    f"WHERE CAST(ingestion_date AS DATE) >= {AS_OF} - 7 GROUP BY region)"
)
CONTENT_FRESHNESS = (
    "SELECT source, region, max(ingestion_date) AS latest_ingestion, count(*)::BIGINT AS total_articles, "
    f"CAST(date_diff('day', CAST(max(ingestion_date) AS DATE), {AS_OF}) AS INTEGER) AS days_since_update "
    "FROM raw_news_articles GROUP BY source, region"
)
MONTHLY_FUNDING = """
monthly AS (
    SELECT region, left(published_date, 7) AS month, count(*)::BIGINT AS deal_count,
           sum(funding_amount_millions) AS total_millions
    FROM tracker WHERE TRY_CAST(left(published_date, 10) AS DATE) IS NOT NULL GROUP BY ALL
)"""
FUNDING_BY_MONTH = _with(*NEWS, TRACKER, MONTHLY_FUNDING) + (
    "SELECT a.region, a.month, a.deal_count, a.total_millions, b.total_millions AS previous_total_millions, "
    f"{_round('a.total_millions - b.total_millions', 2)} AS change_millions FROM monthly a LEFT JOIN monthly b "
    "ON a.region IS NOT DISTINCT FROM b.region "
    "AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"
)
MOST_ACTIVE_REGIONS = _with(*NEWS, TRENDS) + "SELECT region, funding_count, total_funding_billions FROM trends"
TRENDING_COMPANIES = _with(*NEWS, MENTIONS) + (
    "SELECT company, region, mention_count, funding_mentions FROM mentions "
    f"WHERE CAST(last_mentioned AS DATE) >= {AS_OF} - 7"
)
JOB_MARKET_HEALTH = _with(*NEWS, DAILY) + (
    "SELECT region, sum(hiring_articles)::BIGINT AS hiring, sum(layoff_articles)::BIGINT AS layoffs, "
    "(sum(hiring_articles) - sum(layoff_articles))::BIGINT AS net_sentiment FROM daily "
    f"WHERE CAST(ingestion_date AS DATE) >= {AS_OF} - 30 GROUP BY region"
)
INGESTION_MONITOR = (
    "SELECT source, count(*)::BIGINT AS article_count, max(ingestion_timestamp) AS latest_ingestion "
    f"FROM raw_news_articles WHERE CAST(ingestion_date AS DATE) = {AS_OF} GROUP BY source"
)
DEALS_THIS_WEEK = _with(*NEWS, TRACKER) + (
    "SELECT title, funding_round, funding_amount_millions, region FROM tracker "
    f"WHERE TRY_CAST(left(published_date, 10) AS DATE) >= {AS_OF} - 7"
)
EXPANSION_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT title, region, mentioned_companies, opportunity_signals, url, published_date FROM opps WHERE has_expansion"
)
LEADERSHIP_CHANGES = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT title, region, mentioned_companies, funding_round, url, published_date FROM opps "
    "WHERE has_leadership_change"
)
FUNDED_AND_HIRING = _with(*SCORING, OPPORTUNITIES) + (
    f"SELECT title, funding_round, {_round('funding_amount_usd / 1e6', 2)} AS funding_millions, region, "
    "mentioned_companies, url, published_date FROM opps WHERE has_fresh_funding AND has_aggressive_hiring"
)
TECH_TRANSFORMATIONS = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT title, opportunity_signals, region, mentioned_companies, url, published_date FROM opps "
    "WHERE has_tech_transformation"
)
EUROPE_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT title, opportunity_score, opportunity_signals, funding_round, mentioned_companies, url, published_date "
    "FROM opps WHERE region = 'europe' AND opportunity_score >= 5"
)
SEA_OPPORTUNITIES = EUROPE_OPPORTUNITIES.replace("region = 'europe'", "region = 'sea'")
EUROPE_FOCUS = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT title, opportunity_score, mentioned_companies, url FROM opps "
    "WHERE region = 'europe' AND opportunity_score >= 5"
)
RECENT_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT title, opportunity_score, opportunity_signals, region, mentioned_companies, url, published_date, "
    f"CAST(date_diff('day', TRY_CAST(left(published_date, 10) AS DATE), {AS_OF}) AS INTEGER) AS days_ago "
    f"FROM opps WHERE TRY_CAST(left(published_date, 10) AS DATE) >= {AS_OF} - 7"
)
RANKED_COMPANY_LEADS = _with(*SCORING, LEADS) + (
    "SELECT company, region, total_signals, funding_signals, expansion_signals, leadership_signals, "
    f"latest_funding_round, {_round('latest_funding_amount / 1e6', 2)} AS latest_funding_millions, "
    "last_mentioned, all_signals FROM leads WHERE total_signals >= 2"
)
SCALING_STAGE_COMPANIES = _with(*SCORING, LEADS) + (
    "SELECT company, region, total_signals, latest_funding_round, "
    f"{_round('latest_funding_amount / 1e6', 2)} AS funding_millions, expansion_signals, leadership_signals, "
    "last_mentioned FROM leads WHERE latest_funding_round IN ("
    + ", ".join(_q(r) for r in rules.SCALING_STAGE_ROUNDS) + ")"
)
COMPANY_CARDS = _with(*SCORING, LEADS) + (
    f"SELECT company, upper(region) AS region, total_signals, latest_funding_round, "
    f"{_q(rules.CAREERS_SEARCH_PREFIX)} || replace(company, ' ', '+') || '+careers' AS careers_link, "
    "concat_ws(' | ', CASE WHEN funding_signals > 0 THEN funding_signals || ' funding signals' END, "
    "CASE WHEN expansion_signals > 0 THEN expansion_signals || ' expansion signals' END, "
    "CASE WHEN leadership_signals > 0 THEN leadership_signals || ' leadership changes' END) AS signal_summary "
    "FROM leads"
)
DETECTION_SUMMARY = _with(*SCORING, OPPORTUNITIES, LEADS) + (
    "SELECT (SELECT count(*) FROM scored)::BIGINT AS articles_analyzed, "
    "(SELECT count(*) FROM opps)::BIGINT AS high_priority, (SELECT count(*) FROM leads)::BIGINT AS company_leads"
)
SILVER_QUALITY_SUMMARY = _with(*NEWS) + (
    "SELECT (SELECT count(*) FROM raw_news_articles)::BIGINT AS bronze_rows, count(*)::BIGINT AS silver_rows, "
    "count_if(has_funding)::BIGINT AS funding_rows, count_if(has_acquisition)::BIGINT AS acquisition_rows, "
    "count_if(is_layoff)::BIGINT AS layoff_rows, count_if(is_hiring)::BIGINT AS hiring_rows FROM silver"
)
JOB_DATE_RANGE = (
    "SELECT count(*)::BIGINT AS row_count, min(ingestion_date) AS earliest_date, max(ingestion_date) AS latest_date "
    "FROM raw_job_postings"
)
NEWS_COUNTS_BY = (
    "SELECT 'all' AS dimension, 'all' AS value, count(*)::BIGINT AS row_count FROM raw_news_articles "
    "UNION ALL SELECT 'source', source, count(*) FROM raw_news_articles GROUP BY source "
    "UNION ALL SELECT 'region', region, count(*) FROM raw_news_articles GROUP BY region "
    "UNION ALL SELECT 'source_region', source || '/' || coalesce(region, ''), count(*) FROM raw_news_articles "
    "GROUP BY source, region "
    "UNION ALL SELECT 'ingestion_date', ingestion_date, count(*) FROM raw_news_articles GROUP BY ingestion_date"
)


def _first_label(text: str, table: list, fallback: str) -> str:
    branches = " ".join(f"WHEN {_any(text, entry[1])} THEN {_q(entry[0])}" for entry in table)
    return f"CASE {branches} ELSE {_q(fallback)} END"


def _job_rules() -> dict[str, str]:
    title, both = "lower(title)", "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"
    scopes = {"title": title, "title_description": both}
    families = _labels([(label, _any(scopes[scope], kws)) for label, scope, kws in rules.JOB_FAMILIES])
    categories = (
        f"CASE WHEN title IS NULL OR title = '' THEN []::VARCHAR[] WHEN len({families}) > 0 THEN {families} "
        f"ELSE ['{rules.JOB_FAMILY_FALLBACK}'] END"
    )
    level = (
        f"CASE WHEN title IS NULL OR title = '' THEN '{rules.SENIORITY_EMPTY}' "
        f"ELSE {_first_label(title, rules.SENIORITY_LEVELS, rules.SENIORITY_FALLBACK)} END"
    )
    region = (
        f"CASE WHEN location IS NULL OR location = '' THEN '{rules.JOB_REGION_EMPTY}' "
        f"ELSE {_first_label('lower(location)', rules.JOB_REGIONS, rules.JOB_REGION_FALLBACK)} END"
    )
    salary_text = "coalesce(description, '') || ' ' || coalesce(salary, '')"
    salary = "coalesce(" + ", ".join(
        f"NULLIF(regexp_extract({salary_text}, {_q(p.replace('(?iU)', '(?i)'))}, 0), '')"
        for p in rules.SALARY_PATTERNS
    ) + ")"
    base = " ".join(f"WHEN seniority_level = {_q(label)} THEN {b}" for label, _, b in rules.SENIORITY_LEVELS)
    targets = ", ".join(_q(r) for r in rules.TARGET_JOB_REGIONS)
    relevance = (
        f"CAST((CASE {base} ELSE {rules.SENIORITY_FALLBACK_BASE} END) "
        f"+ CASE WHEN region IN ({targets}) THEN {rules.TARGET_REGION_BOOST} ELSE 0 END "
        f"+ CASE WHEN len(job_categories) > 1 THEN {rules.MULTI_FAMILY_BOOST} ELSE 0 END AS INTEGER)"
    )
    return {"categories": categories, "level": level, "region": region, "salary": salary, "relevance": relevance}


_J = _job_rules()

SILVER_JOBS = f"""
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY ingestion_timestamp DESC, source ASC NULLS FIRST,
            search_title ASC NULLS FIRST, search_location ASC NULLS FIRST) AS rn
        FROM raw_job_postings) WHERE rn = 1
),
silver_jobs AS (
    SELECT *, {_J['relevance']} AS relevance_score FROM (
        SELECT *, {_J['categories']} AS job_categories, {_J['level']} AS seniority_level, {_J['region']} AS region,
               {_J['salary']} AS salary_range
        FROM latest)
)"""

JOB_CATEGORIES = (
    f"SELECT title, description, {_J['categories']} AS job_categories "
    "FROM (SELECT DISTINCT title, description FROM raw_job_postings)"
)
SENIORITY_LEVEL = f"SELECT title, {_J['level']} AS seniority_level FROM (SELECT DISTINCT title FROM raw_job_postings)"
JOB_REGION = f"SELECT location, {_J['region']} AS region FROM (SELECT DISTINCT location FROM raw_job_postings)"
SALARY_RANGE = (
    f"SELECT description, salary, {_J['salary']} AS salary_range "
    "FROM (SELECT DISTINCT description, salary FROM raw_job_postings)"
)
LATEST_PER_URL = _with(SILVER_JOBS) + "SELECT * FROM latest"
JOB_DEDUP_SUMMARY = _with(SILVER_JOBS) + (
    "SELECT (SELECT count(*) FROM raw_job_postings)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after, "
    "((SELECT count(*) FROM raw_job_postings) - count(*))::BIGINT AS rows_removed, "
    "list_sort(list_distinct(list(region))) AS regions, "
    "list_sort(list_distinct(list(seniority_level))) AS seniority_levels FROM silver_jobs"
)
JOB_COUNTS_BY = _with(SILVER_JOBS) + (
    "SELECT 'all_raw' AS dimension, 'all' AS value, count(*)::BIGINT AS row_count FROM raw_job_postings "
    "UNION ALL SELECT 'source', source, count(*) FROM raw_job_postings GROUP BY source "
    "UNION ALL SELECT 'search_title', search_title, count(*) FROM raw_job_postings GROUP BY search_title "
    "UNION ALL SELECT 'all_silver', 'all', count(*) FROM silver_jobs "
    "UNION ALL SELECT 'region', region, count(*) FROM silver_jobs GROUP BY region "
    "UNION ALL SELECT 'seniority_level', seniority_level, count(*) FROM silver_jobs GROUP BY seniority_level"
)
TOP_JOBS = _with(SILVER_JOBS) + (
    "SELECT title, seniority_level, region, relevance_score FROM silver_jobs ORDER BY relevance_score DESC, "
    "url ASC NULLS FIRST, source ASC NULLS FIRST, search_title ASC NULLS FIRST, search_location ASC NULLS FIRST "
    "LIMIT 10"
)

# Ranked lists. Ties on every ordering column are identical in the listed columns.

_OPP_ORDER = ("opportunity_score DESC, published_date DESC NULLS LAST, article_id ASC, ingestion_date DESC, "
              "source ASC, title ASC")
_DEAL_TAIL = "article_id ASC, ingestion_date DESC, source ASC"
_PUBLISHED_DAY = "TRY_CAST(left(published_date, 10) AS DATE)"


def _ranked(source: str, order: str, k: int, columns: str, where: str = "TRUE") -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {columns} FROM {source} "
        f"WHERE {where} ORDER BY {order} LIMIT {k}"
    )


TOP_COMPANIES = _with(*NEWS, MENTIONS) + _ranked(
    "mentions", "mention_count DESC, company ASC NULLS FIRST, region ASC NULLS FIRST", 50,
    "company, region, mention_count, funding_mentions, acquisition_mentions, last_mentioned, "
    "CASE WHEN funding_mentions > 0 THEN 'Fundraising' WHEN acquisition_mentions > 0 THEN 'M&A' "
    "ELSE 'General News' END AS primary_activity",
)
MOST_MENTIONED_COMPANIES = _with(*NEWS, MENTIONS) + _ranked(
    "mentions", "mention_count DESC, company ASC NULLS FIRST, region ASC NULLS FIRST", 20,
    "company, region, mention_count, funding_mentions",
)
RECENT_FUNDING_ROUNDS = _with(*NEWS, TRACKER) + _ranked(
    "tracker", f"published_date DESC, {_DEAL_TAIL}", 20,
    "title, funding_round, funding_amount_millions AS amount_usd_millions, region, mentioned_companies, "
    "published_date, source",
    f"{_PUBLISHED_DAY} >= {AS_OF} - 30",
)
HIGH_VALUE_DEALS = _with(*NEWS, TRACKER) + _ranked(
    "tracker", f"funding_amount_millions DESC, published_date DESC NULLS LAST, {_DEAL_TAIL}", 25,
    "title, funding_round, funding_amount_millions, region, mentioned_companies, url, published_date",
    "funding_amount_millions >= 10",
)
LATEST_DEALS = _with(*NEWS, TRACKER) + _ranked(
    "tracker", f"published_date DESC NULLS LAST, {_DEAL_TAIL}", 10,
    "title, funding_round, funding_amount_millions, region",
)
BIGGEST_DEALS_THIS_MONTH = _with(*NEWS, TRACKER) + _ranked(
    "tracker", f"funding_amount_millions DESC NULLS LAST, published_date DESC, {_DEAL_TAIL}", 10,
    "title, funding_amount_millions, region, url",
    f"{_PUBLISHED_DAY} >= date_trunc('month', {AS_OF})",
)
TOP_HEADLINES = _with(*NEWS) + _ranked(
    "silver", "published_date DESC, article_id ASC, ingestion_timestamp ASC, source ASC", 30,
    "title, source, region, CASE WHEN has_funding AND has_acquisition THEN 'Funding + M&A' "
    "WHEN has_funding THEN 'Funding' ELSE 'Acquisition' END AS news_type, funding_round, "
    "funding_amount_usd / 1e6 AS amount_millions, url, published_date",
    f"(has_funding OR has_acquisition) AND {_PUBLISHED_DAY} >= {AS_OF} - 7",
)
TOP_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + _ranked(
    "opps", _OPP_ORDER, 25,
    "title, opportunity_score, opportunity_signals, region, funding_round, "
    f"{_round('funding_amount_usd / 1e6', 2)} AS funding_millions, mentioned_companies, url, published_date",
    "opportunity_score >= 7",
)
HIGH_SCORE_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + _ranked(
    "opps", _OPP_ORDER, 20,
    "title, opportunity_score, opportunity_signals, region, mentioned_companies, url", "opportunity_score >= 7",
)
COMPANIES_TO_RESEARCH = _with(*SCORING, LEADS) + _ranked(
    "leads", "total_signals DESC, company ASC, region ASC NULLS FIRST", 30,
    "company, region, total_signals, funding_signals, expansion_signals, leadership_signals, latest_funding_round",
    "total_signals >= 2",
)
MULTI_SIGNAL_COMPANIES = _with(*SCORING, LEADS) + _ranked(
    "leads", "total_signals DESC, last_mentioned DESC NULLS LAST, company ASC, region ASC NULLS FIRST", 30,
    "company, region, total_signals, funding_signals, expansion_signals, leadership_signals, latest_funding_round, "
    "CASE WHEN funding_signals > 0 AND expansion_signals > 0 THEN 'Funding + Expansion' "
    "WHEN funding_signals > 0 AND leadership_signals > 0 THEN 'Funding + Leadership Change' "
    "WHEN expansion_signals > 0 AND leadership_signals > 0 THEN 'Expansion + Leadership Change' "
    "ELSE 'Multiple Signals' END AS opportunity_type, last_mentioned",
    "total_signals >= 3",
)
COMPANY_WATCHLIST = _with(*SCORING, LEADS) + _ranked(
    "leads", "total_signals DESC, latest_funding_amount DESC NULLS LAST, company ASC, region ASC NULLS FIRST", 50,
    "company, region, total_signals, latest_funding_round, "
    f"{_round('latest_funding_amount / 1e6', 2)} AS funding_millions, last_mentioned, "
    f"{_q(rules.CAREERS_SEARCH_PREFIX)} || replace(company, ' ', '+') || '+careers' AS careers_search",
    f"total_signals >= 2 AND TRY_CAST(left(last_mentioned, 10) AS DATE) >= {AS_OF} - 30",
)
WEEKLY_REGIONAL_DIGEST = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT region, rank_in_region, title, opportunity_score, opportunity_signals, funding_round, "
    "mentioned_companies, url, published_date FROM (SELECT *, CAST(row_number() OVER (PARTITION BY region "
    "ORDER BY opportunity_score DESC, published_date DESC, article_id ASC, ingestion_date DESC, source ASC, "
    f"title ASC) AS INTEGER) AS rank_in_region FROM opps WHERE {_PUBLISHED_DAY} >= {AS_OF} - 7) "
    "WHERE rank_in_region <= 3"
)
_DIGEST_OPPS = _ranked(
    "opps", _OPP_ORDER, 10,
    "article_id, title, source, region, opportunity_score, opportunity_signals, funding_round, funding_amount_usd, "
    "mentioned_companies, url, published_date, ingestion_date",
    f"CAST(ingestion_date AS DATE) >= {AS_OF} - 1 AND opportunity_score >= 5",
)
_DIGEST_COMPANIES = _ranked(
    "leads", "total_signals DESC, last_mentioned DESC NULLS LAST, company ASC, region ASC NULLS FIRST", 10,
    "company, region, mention_count, funding_signals, expansion_signals, leadership_signals, latest_funding_round, "
    "latest_funding_amount, last_mentioned, all_signals, total_signals",
    f"TRY_CAST(left(last_mentioned, 10) AS DATE) >= {AS_OF} - 1 AND total_signals >= 2",
)
DIGEST_OPPORTUNITIES = _with(*SCORING, OPPORTUNITIES) + _DIGEST_OPPS
DIGEST_COMPANIES = _with(*SCORING, LEADS) + _DIGEST_COMPANIES
DIGEST_SUMMARY = _with(*SCORING, OPPORTUNITIES, LEADS, f"o AS ({_DIGEST_OPPS})", f"c AS ({_DIGEST_COMPANIES})") + (
    "SELECT (SELECT count(*) FROM o)::BIGINT AS opportunity_count, (SELECT count(*) FROM c)::BIGINT AS company_count, "
    "((SELECT count(*) FROM o) > 0 OR (SELECT count(*) FROM c) > 0) AS should_send"
)
RECENT_ARTICLES = _ranked(
    "raw_news_articles", "published_date DESC NULLS LAST, article_id ASC, ingestion_timestamp ASC, source ASC", 20,
    "source, title, published_date, region, url",
)
LAST_INGESTED = _ranked(
    "raw_news_articles", "ingestion_timestamp DESC, article_id ASC, source ASC", 10,
    "source, title, published_date, region, ingestion_timestamp",
)
TODAYS_ARTICLES = _ranked(
    "raw_news_articles", "ingestion_timestamp DESC, article_id ASC, source ASC", 10,
    "source, title, published_date, region, url", f"CAST(ingestion_date AS DATE) = {AS_OF}",
)
LABEL_FREQUENCIES = _with(*SCORING, SILVER_JOBS) + (
    "SELECT 'article_category' AS kind, label, count(*)::BIGINT AS frequency "
    "FROM (SELECT unnest(article_categories) AS label FROM silver) GROUP BY label "
    "UNION ALL SELECT 'opportunity_signal', label, count(*) FROM (SELECT unnest(opportunity_signals) AS label "
    "FROM scored) GROUP BY label "
    "UNION ALL SELECT 'job_category', label, count(*) FROM (SELECT unnest(job_categories) AS label "
    "FROM silver_jobs) GROUP BY label"
)
DATA_QUALITY_REPORT = (
    "SELECT count(*)::BIGINT AS total_rows, count(DISTINCT article_id)::BIGINT AS distinct_ids, "
    "(count(*) - count(DISTINCT article_id))::BIGINT AS repeated_id_rows, "
    "(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_news_articles)))::BIGINT AS exact_repeat_rows, "
    "count_if(published_date IS NULL)::BIGINT AS null_published, "
    "count_if(published_date IS NOT NULL AND NOT coalesce(regexp_full_match(published_date, "
    "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') AND try_strptime(published_date, '%Y-%m-%dT%H:%M:%S') "
    "IS NOT NULL, false))::BIGINT AS bad_published, "
    "count_if(regexp_full_match(published_date, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}') "
    "AND try_strptime(published_date, '%Y-%m-%dT%H:%M:%S') > TRY_CAST(ingestion_timestamp AS TIMESTAMP))::BIGINT "
    "AS future_published, "
    "count_if(url IS NULL OR NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')))::BIGINT AS bad_url, "
    "count_if(region IS NULL OR region NOT IN ('global', 'europe', 'sea'))::BIGINT AS bad_region "
    "FROM raw_news_articles"
)
DEDUP_JOBS_ACROSS_BOARDS = _with(SILVER_JOBS) + (
    "SELECT url, source, title, company, location, seniority_level, region, relevance_score, ingestion_timestamp "
    "FROM (SELECT *, row_number() OVER (PARTITION BY lower(trim(title)), lower(trim(company)) "
    "ORDER BY ingestion_timestamp DESC, url ASC NULLS FIRST) AS rn FROM silver_jobs "
    "WHERE trim(company) <> '') WHERE rn = 1 "
    "UNION ALL SELECT url, source, title, company, location, seniority_level, region, relevance_score, "
    "ingestion_timestamp FROM silver_jobs WHERE company IS NULL OR trim(company) = ''"
)
JOBS_WITH_COMPANY_FUNDING = _with(*SCORING, LEADS, SILVER_JOBS) + (
    "SELECT j.url, j.title, j.company, j.region, j.relevance_score, l.latest_funding_round, "
    "l.latest_funding_amount, coalesce(l.lead_signals, 0)::BIGINT AS lead_signals, "
    "coalesce(l.matching_leads, 0)::BIGINT AS matching_leads "
    "FROM silver_jobs j LEFT JOIN (SELECT lower(trim(company)) AS k, max(latest_funding_round) AS latest_funding_round, "
    "max(latest_funding_amount) AS latest_funding_amount, sum(total_signals) AS lead_signals, "
    "count(*) AS matching_leads FROM leads GROUP BY 1) l ON lower(trim(j.company)) = l.k "
    "WHERE j.company IS NOT NULL AND trim(j.company) <> ''"
)


OPPORTUNITY_CARDS = _with(*SCORING, OPPORTUNITIES) + (
    "SELECT article_id, ingestion_date, opportunity_score, title, url, upper(region) AS region, "
    "CASE WHEN len(mentioned_companies) > 0 THEN array_to_string(list_slice(mentioned_companies, 1, 3), ', ') "
    "ELSE 'N/A' END AS companies_text, array_to_string(opportunity_signals, ', ') AS signals_text, "
    "CASE WHEN funding_amount_usd IS NOT NULL AND funding_amount_usd <> 0 AND funding_round IS NOT NULL "
    "THEN funding_round || ' - $' || printf('%.1f', funding_amount_usd / 1e6) || 'M' "
    "WHEN funding_amount_usd IS NOT NULL AND funding_amount_usd <> 0 "
    "THEN '$' || printf('%.1f', funding_amount_usd / 1e6) || 'M' "
    "WHEN funding_round IS NOT NULL THEN funding_round ELSE '' END AS funding_text FROM opps"
)
OPPORTUNITY_SCORE = _with(*SCORING) + (
    "SELECT article_id, ingestion_timestamp, source, title, opportunity_signals, signal_count, has_fresh_funding, "
    "has_expansion, has_leadership_change, has_aggressive_hiring, has_tech_transformation, opportunity_score "
    "FROM scored"
)
_JOB_RUN_TIME = "CAST((SELECT CAST(max(ingestion_date) AS DATE) FROM raw_job_postings) + 1 AS TIMESTAMP)"
_RAW_JOB_COLUMNS = (
    "job_id, source, title, company, location, description, url, posted_date, search_title, search_location, "
    "salary, job_type, ingestion_timestamp, ingestion_date"
)
ENRICH_JOBS = (
    f"SELECT {_RAW_JOB_COLUMNS}, job_categories, seniority_level, region, salary_range, region = 'remote' AS is_remote, "
    f"{_JOB_RUN_TIME} AS processing_timestamp FROM (SELECT *, {_J['categories']} AS job_categories, "
    f"{_J['level']} AS seniority_level, {_J['region']} AS region, {_J['salary']} AS salary_range "
    "FROM raw_job_postings)"
)
SILVER_JOB_POSTINGS = _with(SILVER_JOBS) + (
    f"SELECT {_RAW_JOB_COLUMNS}, job_categories, seniority_level, region, salary_range, "
    f"region = 'remote' AS is_remote, {_JOB_RUN_TIME} AS processing_timestamp, relevance_score FROM silver_jobs"
)
JOB_SEARCH_PLAN = (
    "SELECT search_pos, title, location, unnest(CASE WHEN location = 'Remote' THEN ['remoteok'] "
    "ELSE ['linkedin', 'indeed'] END) AS source, "
    f"{_q(rules.TIME_FILTERS[7])} AS time_filter, replace(lower(title), ' ', '-') AS title_slug "
    "FROM (SELECT search_pos, title, unnest(locations) AS location FROM job_searches)"
)
ACTIVE_FEEDS = (
    "WITH g AS (SELECT * FROM feed_registry WHERE enabled AND group_name = 'rss_feeds' "
    "ORDER BY group_pos LIMIT 1), "
    "f AS (SELECT unnest(feeds) AS feed, unnest(generate_series(0, len(feeds) - 1)) AS pos FROM g) "
    "SELECT CAST(pos AS INTEGER) AS feed_pos, feed.url AS url, coalesce(feed.name, 'unknown') AS name, "
    "feed.category AS category, coalesce(feed.region, 'global') AS region, "
    "coalesce(feed.countries, []::VARCHAR[]) AS countries, feed.requires_user_agent AS requires_user_agent "
    "FROM f WHERE feed.url IS NOT NULL AND feed.url <> ''"
)


# Query name to reference SQL.
BY_QUERY: dict[str, str] = {
    "funding_round": FUNDING_ROUND,
    "funding_amount": FUNDING_AMOUNT,
    "article_categories": ARTICLE_CATEGORIES,
    "mentioned_companies": MENTIONED_COMPANIES,
    "opportunity_signals": OPPORTUNITY_SIGNALS,
    "gold_daily_activity": GOLD_DAILY_ACTIVITY,
    "gold_funding_tracker": GOLD_FUNDING_TRACKER,
    "gold_regional_trends": GOLD_REGIONAL_TRENDS,
    "gold_company_mentions": GOLD_COMPANY_MENTIONS,
    "gold_category_analysis": GOLD_CATEGORY_ANALYSIS,
    "gold_cto_opportunities": GOLD_CTO_OPPORTUNITIES,
    "gold_company_leads": GOLD_COMPANY_LEADS,
    "regional_overview": REGIONAL_OVERVIEW,
    "daily_activity_trend": DAILY_ACTIVITY_TREND,
    "source_performance": SOURCE_PERFORMANCE,
    "hiring_vs_layoffs": HIRING_VS_LAYOFFS,
    "category_breakdown": CATEGORY_BREAKDOWN,
    "funding_by_round": FUNDING_BY_ROUND,
    "weekly_summary": WEEKLY_SUMMARY,
    "content_freshness": CONTENT_FRESHNESS,
    "most_active_regions": MOST_ACTIVE_REGIONS,
    "funding_by_month": FUNDING_BY_MONTH,
    "trending_companies": TRENDING_COMPANIES,
    "job_market_health": JOB_MARKET_HEALTH,
    "ingestion_monitor": INGESTION_MONITOR,
    "deals_this_week": DEALS_THIS_WEEK,
    "expansion_opportunities": EXPANSION_OPPORTUNITIES,
    "leadership_changes": LEADERSHIP_CHANGES,
    "funded_and_hiring": FUNDED_AND_HIRING,
    "tech_transformations": TECH_TRANSFORMATIONS,
    "europe_opportunities": EUROPE_OPPORTUNITIES,
    "sea_opportunities": SEA_OPPORTUNITIES,
    "europe_focus": EUROPE_FOCUS,
    "recent_opportunities": RECENT_OPPORTUNITIES,
    "ranked_company_leads": RANKED_COMPANY_LEADS,
    "scaling_stage_companies": SCALING_STAGE_COMPANIES,
    "company_cards": COMPANY_CARDS,
    "detection_summary": DETECTION_SUMMARY,
    "silver_quality_summary": SILVER_QUALITY_SUMMARY,
    "news_counts_by": NEWS_COUNTS_BY,
    "job_date_range": JOB_DATE_RANGE,
    "job_categories": JOB_CATEGORIES,
    "seniority_level": SENIORITY_LEVEL,
    "job_region": JOB_REGION,
    "salary_range": SALARY_RANGE,
    "latest_per_url": LATEST_PER_URL,
    "job_dedup_summary": JOB_DEDUP_SUMMARY,
    "job_counts_by": JOB_COUNTS_BY,
    "top_jobs": TOP_JOBS,
    "top_companies": TOP_COMPANIES,
    "most_mentioned_companies": MOST_MENTIONED_COMPANIES,
    "recent_funding_rounds": RECENT_FUNDING_ROUNDS,
    "high_value_deals": HIGH_VALUE_DEALS,
    "latest_deals": LATEST_DEALS,
    "biggest_deals_this_month": BIGGEST_DEALS_THIS_MONTH,
    "top_headlines": TOP_HEADLINES,
    "top_opportunities": TOP_OPPORTUNITIES,
    "high_score_opportunities": HIGH_SCORE_OPPORTUNITIES,
    "companies_to_research": COMPANIES_TO_RESEARCH,
    "multi_signal_companies": MULTI_SIGNAL_COMPANIES,
    "company_watchlist": COMPANY_WATCHLIST,
    "weekly_regional_digest": WEEKLY_REGIONAL_DIGEST,
    "digest_opportunities": DIGEST_OPPORTUNITIES,
    "digest_companies": DIGEST_COMPANIES,
    "digest_summary": DIGEST_SUMMARY,
    "recent_articles": RECENT_ARTICLES,
    "last_ingested": LAST_INGESTED,
    "todays_articles": TODAYS_ARTICLES,
    "label_frequencies": LABEL_FREQUENCIES,
    "data_quality_report": DATA_QUALITY_REPORT,
    "dedup_jobs_across_boards": DEDUP_JOBS_ACROSS_BOARDS,
    "jobs_with_company_funding": JOBS_WITH_COMPANY_FUNDING,
    "opportunity_cards": OPPORTUNITY_CARDS,
    "opportunity_score": OPPORTUNITY_SCORE,
    "enrich_jobs": ENRICH_JOBS,
    "silver_job_postings": SILVER_JOB_POSTINGS,
    "job_search_plan": JOB_SEARCH_PLAN,
    "active_feeds": ACTIVE_FEEDS,
}
