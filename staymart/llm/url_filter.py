"""Allow or block URLs with pattern rules, using only built-in SQL functions.

Each rule is indexed by the literal token in its pattern that occurs in the fewest URLs. An equi-join of a URL's
tokens against that index finds its candidate rules, and only their regular expressions are evaluated. The cost per
URL is therefore nearly independent of the size of the rule table, which may itself be too large to broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

from staymart.functions import named_exprs
from staymart.llm.corpus import select_exact_columns
from staymart.operators.joins import lookup_join
from staymart.operators.numbering import SLOT_COLUMN, with_slots
from staymart.sources.storage import checkpoint, materialize

RULES_SCHEMA = "host string, path string, verdict string, priority int"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# A pattern token is a complete token of every matching URL, unless it is next to a wildcard or ends the pattern.
_LITERAL_TOKEN_PATTERN = f"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?=[^A-Za-z0-9*])"
# Catch-all token added to every URL. Rules without a literal token are indexed under it.
_ANY_TOKEN = ""


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host`` and ``path`` with the best ``rule``, its ``priority`` and ``verdict``.

    The host follows the first ``://`` in ``url`` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. Long URLs, duplicate rows and rows with a null id
    are classified like any other. Extra columns are ignored regardless of their names, and empty input returns
    no rows.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix of the
    URL's path. ``*`` matches any text within the host or the path, as does null. A rule's name is its host followed
    by its path. Precedence goes to the highest priority, then the longest rule, then ``block`` over ``allow``, then
    the name that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a null
    verdict are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = select_exact_columns(pages, "page_id", "url").select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls = materialize(with_slots(parsed))

    targets = urls.select(SLOT_COLUMN, concat("host", "path").alias("target"))
    url_tokens = array_distinct(regexp_extract_all("target", lit(_TOKEN_PATTERN), 0))
    tokens = targets.withColumn("token", explode(array_append(url_tokens, _ANY_TOKEN)))
    candidates = lookup_join(
        tokens, checkpoint(index_rules(rules, tokens)), ["token"], "inner"
    )
    best_matches = (
        candidates.filter("regexp_like(target, regex)")
        .groupBy(SLOT_COLUMN)
        .agg(*named_exprs(best="max(struct(priority, length(rule), verdict, rule))"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, SLOT_COLUMN, "left").select(
        "page_id", "host", "path", "best.rule", "best.priority", verdict
    )


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compile each distinct rule to a regex and key it by its least frequent literal token in ``tokens.token``."""
    host = _ascii_lower(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    subdomain_regex = when(host.startswith("*"), "").otherwise(r"(?:[^/]*\.)?")
    regex = concat(
        lit("(?s)^"),
        subdomain_regex,
        _wildcard_to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        _wildcard_to_regex(path, ".*?"),
    )
    literal_tokens = regexp_extract_all(
        concat_ws("/", host, path), lit(_LITERAL_TOKEN_PATTERN), 0
    )
    rule_tokens = (
        select_exact_columns(rules, "host", "path", "verdict", "priority")
        .filter("verdict IS NOT NULL")
        .select(
            concat(host, path).alias("rule"),
            regex.alias("regex"),
            "verdict",
            coalesce("priority", lit(0)).alias("priority"),
            explode_outer(literal_tokens).alias("token"),
        )
    )
    matched_tokens = lookup_join(
        tokens.select("token"),
        rule_tokens.select("token").distinct(),
        ["token"],
        "left_semi",
    )
    rule_token_counts = lookup_join(
        rule_tokens, checkpoint(matched_tokens.groupBy("token").count()), ["token"]
    )
    rarest_token = min_by(
        "token", expr("struct(coalesce(count, 0), -length(token), token)")
    )
    by_rule = rule_token_counts.groupBy("rule", "regex", "verdict", "priority")
    return by_rule.agg(coalesce(rarest_token, lit(_ANY_TOKEN)).alias("token"))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return regexp_replace(escaped, r"\*+", wildcard_regex)
