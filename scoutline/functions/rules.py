"""Keyword and pattern rules, kept as plain data.

Every rule is a label with keywords. A keyword hits when it is a substring of the
lower-cased text; there are no word boundaries, so "cto" also hits "director".
Labels come out in the order listed here. The values below must stay as they are:
they define which articles and jobs each label covers.
"""

from __future__ import annotations

# News topics of an article, tested on title and description.
# "hiring" applies only when "layoffs" did not hit.
ARTICLE_TOPICS: list[tuple[str, list[str]]] = [
    ("funding", ["funding", "raises", "raised", "series", "investment", "round", "closes"]),
    ("acquisition", ["acquisition", "acquired", "acquires", "merger", "bought", "buys"]),
    ("product_launch", ["launches", "launched", "unveils", "released", "announces", "introduces", "new product"]),
    ("layoffs", ["layoffs", "laid off", "job cuts", "downsizing", "redundancies"]),
    ("hiring", ["hiring", "jobs", "recruitment", "careers"]),
    ("ipo", ["ipo", "going public", "public offering", "lists on"]),
    ("partnership", ["partnership", "partners with", "collaboration", "teams up"]),
    ("expansion", ["expansion", "expands", "enters market", "opens office"]),
]
TOPIC_FALLBACK = "general"

# Hiring-opportunity signals, tested on title, description and content, with their score weights.
OPPORTUNITY_SIGNALS: list[tuple[str, list[str], int]] = [
    ("fresh_funding", ["series b", "series c", "raised", "funding round", "closes"], 3),
    ("regional_expansion", ["expands to", "expansion", "opens office", "new office", "enters market",
                            "launches in", "regional", "apac", "emea", "opens", "establishes presence"], 4),
    ("leadership_change", ["cto", "chief technology", "vp engineering", "vp product", "head of engineering",
                           "head of technology", "chief technical", "appoints", "joins as", "new cto",
                           "leadership team", "executive team", "c-suite"], 5),
    ("aggressive_hiring", ["hiring", "recruitment", "doubles team", "expands team", "aggressive hiring",
                           "hiring spree", "looking for", "jobs", "careers", "join our team"], 2),
    ("tech_transformation", ["platform", "rebuilds", "migrates to", "ai transformation", "digital transformation",
                             "cloud migration", "modernization", "new platform", "tech stack", "architecture"], 2),
    ("acquisition_activity", ["acquired", "acquisition", "merger", "acquires"], 2),
    ("rapid_growth", ["rapid growth", "fastest growing", "scales", "doubles revenue", "unicorn", "valuation",
                      "growth", "scaling"], 1),
]

# Signals that get their own boolean column, as (signal, column).
SIGNAL_FLAGS: list[tuple[str, str]] = [
    ("fresh_funding", "has_fresh_funding"),
    ("regional_expansion", "has_expansion"),
    ("leadership_change", "has_leadership_change"),
    ("aggressive_hiring", "has_aggressive_hiring"),
    ("tech_transformation", "has_tech_transformation"),
]

# Role families of a job posting. The scope says which text a family is tested on:
# "title" is the title alone, "title_description" the title, a space and the description.
JOB_FAMILIES: list[tuple[str, str, list[str]]] = [
    ("executive_tech", "title", ["cto", "chief technology", "vp engineering", "vice president engineering",
                                 "head of engineering", "vp product", "director of engineering"]),
    ("ai_ml", "title_description", ["vp ai", "vp ml", "head of ai", "head of ml", "chief ai", "ai director",
                                    "ml director", "machine learning"]),
    ("solution_presales", "title_description", ["solution architect", "solutions architect", "presales",
                                                "sales engineer", "solutions engineer", "technical advisor"]),
]
JOB_FAMILY_FALLBACK = "other"

# Seniority of a job title: first rule that hits wins; with the base of the relevance score.
SENIORITY_LEVELS: list[tuple[str, list[str], int]] = [
    ("c_level", ["cto", "chief", "c-level"], 100),
    ("vp", ["vp", "vice president", "v.p."], 90),
    ("director", ["head of", "director"], 75),
    ("principal", ["principal", "lead", "staff"], 60),
    ("senior", ["senior", "sr."], 40),
]
SENIORITY_FALLBACK = "mid_level"
SENIORITY_EMPTY = "unknown"
SENIORITY_FALLBACK_BASE = 20

# Target region of a job location: first rule that hits wins.
JOB_REGIONS: list[tuple[str, list[str]]] = [
    ("remote", ["remote", "worldwide", "global", "anywhere"]),
    ("europe", ["germany", "switzerland", "austria", "berlin", "munich", "zurich", "vienna", "hamburg", "frankfurt"]),
    ("sea", ["singapore", "malaysia", "indonesia", "thailand", "vietnam", "philippines", "hong kong", "bangkok",
             "jakarta", "kuala lumpur"]),
    ("us", ["united states", "usa", "us,", "san francisco", "new york", "boston", "seattle", "austin"]),
]
JOB_REGION_FALLBACK = "other"
JOB_REGION_EMPTY = "unknown"

# Relevance boosts on top of the seniority base.
TARGET_JOB_REGIONS = ["europe", "sea", "remote"]
TARGET_REGION_BOOST = 10
MULTI_FAMILY_BOOST = 5

# Funding round patterns on lower-cased text; the first pattern that matches decides.
# Each entry is (regex, label); a label of None means "group 1, upper-cased".
ROUND_PATTERNS: list[tuple[str, str | None]] = [
    (r"series ([a-f])", None),
    (r"seed round", "SEED"),
    (r"pre-seed", "PRE-SEED"),
    (r"ipo", "IPO"),
    (r"(acquisition|acquired)", None),
]

# Every label that the round patterns give, in alphabetical order.
ROUND_LABELS = ["A", "ACQUIRED", "ACQUISITION", "B", "C", "D", "E", "F", "IPO", "PRE-SEED", "SEED"]

# Funding amount patterns on lower-cased text; the first that matches decides: group 1 times the unit.
# (?U) makes white space and word boundaries Unicode-aware.
AMOUNT_PATTERNS: list[tuple[str, float]] = [
    (r"(?U)\$(\d+(?:\.\d+)?)\s*(?:billion|bn)", 1e9),
    (r"(?U)\$(\d+(?:\.\d+)?)\s*(?:million|mn|m)\b", 1e6),
    (r"(?U)(\d+(?:\.\d+)?)\s*(?:billion|bn)", 1e9),
    (r"(?U)(\d+(?:\.\d+)?)\s*(?:million|mn|m)\b", 1e6),
]

# Salary-range patterns, case-insensitive; the whole match of the first that matches is kept.
SALARY_PATTERNS: list[str] = [
    r"(?iU)[\$€£]\s*(\d{1,3}[,k]?\d{0,3})\s*-\s*[\$€£]?\s*(\d{1,3}[,k]?\d{0,3})",
    r"(?iU)(\d{1,3}[,k]?\d{0,3})\s*-\s*(\d{1,3}[,k]?\d{0,3})\s*[\$€£]",
]

# Salary token of a remote-board summary: case-sensitive, first match.
SALARY_TOKEN_PATTERN = r"\$[\d,k-]+"

# Headline words that never count as a company on their own (case-sensitive, whole candidate).
COMPANY_STOP_WORDS = ["The", "A", "An", "In", "On", "At", "To", "For", "Of", "And", "Or", "But"]
MAX_COMPANIES = 5

# Rounds that mark a scaling-stage company.
SCALING_STAGE_ROUNDS = ["B", "C", "SERIES B", "SERIES C"]

# Default prefix of the careers search link.
CAREERS_SEARCH_PREFIX = "https://www.google.com/search?q="

# Job-board request time filters by look-back days; any other value uses the 7-day filter.
TIME_FILTERS: dict[int, str] = {1: "r86400", 7: "r604800", 30: "r2592000"}
DEFAULT_TIME_FILTER = "r604800"
