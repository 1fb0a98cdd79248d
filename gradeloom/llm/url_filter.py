"""Match URLs against allow and block rules that may be too numerous to test one by one.

Each rule is indexed by one literal token that every matching URL must contain, choosing the least
frequent such token in the input URLs. Joining a URL's tokens to this inverted index yields a few
candidate rules, and only their regexes are evaluated. Uses only built-in functions.

A pattern is a host followed by an optional path starting with ``/``. It matches that host and all its
subdomains when the path is a prefix of the rest of the URL, excluding any ``#`` fragment. In both
parts, ``*`` is a wildcard (a host wildcard cannot match past the host) and ``^`` matches an
alphanumeric token boundary::

    example.com/en/      English pages of example.com and its subdomains
    *^casino^*           any host with the word "casino"
    */*^sessionid=       any URL with that parameter
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeloom.llm.frames import (
    SideTable,
    literal_table,
    join_lookup,
    stage,
    unique_column_name,
)
from gradeloom.llm.text import lower_ascii
from gradeloom.runtime import frees_scratch

ALLOW, BLOCK = "allow", "block"
# Capture groups: host, path, query.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
TOKEN_CHAR_PATTERN = "[A-Za-z0-9]"
TOKEN_BOUNDARY_PATTERN = f"(?:(?<!{TOKEN_CHAR_PATTERN})|(?!{TOKEN_CHAR_PATTERN}))"
# Sentinel token added to every URL; the index key for rules with no literal token.
CATCH_ALL = ""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Build a DataFrame from (pattern, verdict, priority) tuples. Larger rule sets can be any table with these columns."""
    return literal_table(spark, rules, "pattern string, verdict string, priority int")


@frees_scratch
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``priority``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path
    continues to ``?`` or ``#``. Matching rules are ranked by highest priority, then longest pattern,
    then block over allow, then lexicographically greatest pattern. If no rule matches, the verdict
    is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. URLs are never truncated and are
    deduplicated before matching. The id may be null and is only used as a salt to spread duplicate
    URLs across tasks. Rules without a pattern or verdict are ignored, a null priority is treated as
    0, and duplicate rules have no effect.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    normalized_url = F.concat(lower_ascii(host), path, query)
    distinct_urls_df = stage(pages.select(normalized_url.alias("address")).distinct())
    tokens = F.array_append(
        F.array_distinct(
            F.regexp_extract_all("address", F.lit(f"{TOKEN_CHAR_PATTERN}+"), 0)
        ),
        CATCH_ALL,
    )
    postings_df = distinct_urls_df.select("address", F.explode(tokens).alias("token"))

    rule_index = SideTable.of(index_rules(rules, postings_df))
    candidates_df = join_lookup(
        postings_df, F.col("token"), rule_index, "rule", F.col("address"), "inner"
    )
    matches_df = candidates_df.filter(
        F.regexp_instr("address", F.col("rule.regex")) > 0
    )
    precedence = F.struct(
        "rule.priority",
        F.length("rule.pattern").alias("length"),
        "rule.verdict",
        "rule.pattern",
    )
    best_matches_df = matches_df.groupBy(F.col("address").alias("key")).agg(
        F.max(precedence).alias("rule")
    )

    match_column = unique_column_name(pages, "winner")
    best_rule = F.col(match_column)["rule"]
    joined_df = join_lookup(
        pages,
        normalized_url,
        SideTable.of(best_matches_df),
        match_column,
        F.col(id_column),
    )
    output_columns = {
        "host": lower_ascii(host),
        "path": path,
        "rule": best_rule.pattern,
        "priority": best_rule.priority,
        "verdict": F.coalesce(best_rule.verdict, F.lit(default)),
    }
    return joined_df.withColumns(output_columns).drop(match_column)


def index_rules(rules: DataFrame, postings_df: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and a join ``key``: its least frequent token in ``postings_df``."""
    valid_df = rules.filter("pattern != '' AND verdict IS NOT NULL")
    valid_df = valid_df.select(
        "pattern", "verdict", F.coalesce("priority", F.lit(0)).alias("priority")
    )
    host = lower_ascii(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    # A host is anchored at its end, but a path is a prefix match, so its trailing token may be incomplete.
    full_pattern = F.concat(host, path, F.when(path == "", "").otherwise("*"))
    literals = F.regexp_extract_all(
        full_pattern,
        F.lit(rf"(?<!{TOKEN_CHAR_PATTERN}|\*){TOKEN_CHAR_PATTERN}++(?!\*)"),
        0,
    )
    rule_tokens_df = valid_df.select("*", F.explode_outer(literals).alias("token"))
    token_counts_df = rule_tokens_df.join(
        postings_df.groupBy("token").count(), "token", "left"
    ).fillna({"count": 0})
    rarest_token = F.coalesce(F.min(F.struct("count", "token")).token, F.lit(CATCH_ALL))
    indexed_df = token_counts_df.groupBy("pattern", "verdict", "priority").agg(
        rarest_token.alias("key")
    )
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/?]*\.)?"),
        _pattern_to_regex(host, "[^/?]"),
        F.lit(r"(?![^/?])"),
        _pattern_to_regex(path, "."),
    )
    return indexed_df.withColumn("regex", regex)


def _pattern_to_regex(pattern: Column, wildcard_class: str) -> Column:
    """Convert a wildcard pattern to a regular expression.

    Each segment between two wildcards becomes an atomic group that matches its first occurrence.
    This preserves all matches and prevents catastrophic backtracking on patterns with many wildcards.
    """
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    segments = F.split(
        F.replace(escaped, F.lit("^"), F.lit(TOKEN_BOUNDARY_PATTERN)), r"\*"
    )

    def segment_to_regex(segment: Column, index: Column) -> Column:
        lazy_match = F.concat(F.lit(f"{wildcard_class}*?"), segment)
        atomic_group = F.concat(F.lit("(?>"), lazy_match, F.lit(")"))
        return (
            F.when(index == 0, segment)
            .when(index == F.size(segments) - 1, lazy_match)
            .otherwise(atomic_group)
        )

    return F.array_join(F.transform(segments, segment_to_regex), "")
