"""Default URL filter rules, used when a job is not given its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymart.llm.url_filter import RULES_SCHEMA
from staymart.sources.tables import from_records

# Site-specific rules take precedence over generic patterns.
SITE_PRIORITY, PATTERN_PRIORITY = 1, 0

SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Keywords that indicate adult, gambling, online pharmacy, advertising and spam hosts.
BLOCKED_HOST_KEYWORDS = "adult porn xxx escort casino poker bets betting pills viagra ads adserver spam warez".split()
# A keyword matches only as a whole domain label or a hyphen-delimited part of one.
HOST_PATTERN_TEMPLATES = ("{}.*", "{}-*", "*-{}.*", "*-{}-*")
# Paths that serve forms or machine-generated content rather than prose.
BLOCKED_PATHS = (
    "/wp-admin/",
    "/wp-login.php",
    "/cgi-bin/",
    "*/checkout/",
    "*/cart/",
    "*/adclick/",
    "/sitemap*.xml",
)


def default_rules(spark: SparkSession) -> DataFrame:
    """Return the site-specific rules and the blocklist patterns as a single rules DataFrame."""
    patterns = [
        (template.format(keyword), "")
        for keyword in BLOCKED_HOST_KEYWORDS
        for template in HOST_PATTERN_TEMPLATES
    ]
    patterns += [("*", path) for path in BLOCKED_PATHS]
    rules = [(host, path, verdict, SITE_PRIORITY) for verdict, host, path in SITE_RULES]
    rules += [(host, path, "block", PATTERN_PRIORITY) for host, path in patterns]
    return from_records(
        spark,
        [dict(zip(("host", "path", "verdict", "priority"), rule)) for rule in rules],
        RULES_SCHEMA,
    )
