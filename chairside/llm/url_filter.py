"""Match URLs against allowlists and blocklists using short hash prefixes.

A rule specifies a host and a path. To avoid a cross join of rules and URLs, each URL is expanded into the few host
suffixes and path prefixes that a rule could match. These candidates are equi-joined to the rules on the first four
bytes of their SHA-256 digest, and the full digest then confirms the match. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairside.functions.values import typed_literal
from chairside.llm.expressions import ascii_lower, bind, empty_if_null
from chairside.operators.joins import Lookup, salted_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and ``verdict`` for each row of ``pages``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
    precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A null URL, or one without ``://``, has an empty host and path and matches no rule.
    Duplicate rows and null ids are preserved, and other columns are ignored.

    Args:
        pages: ``page_id`` and ``url``.
        rules: Any number of rows with ``host``, ``path`` and ``verdict``. A null path matches every path. Rules
            without a host or a verdict are ignored.
        prefix_bytes: Join key length in bytes, from 1 to 7. Affects performance only, not the result.
    """
    url = empty_if_null("url")
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    valid_rules = valid_rules.select(
        ascii_lower("host").alias("host"),
        empty_if_null("path").alias("path"),
        "verdict",
    )

    hash_prefix = (
        F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10)
        .cast("bigint")
        .alias("prefix")
    )
    candidates = parsed_urls.select(
        "host", "path", F.explode(_expression_digests(valid_rules)).alias("digest")
    )
    prefix_matches = _build_rule_lookup(valid_rules, hash_prefix).join(
        candidates.select("*", hash_prefix), "inner", spread_by=["host", "path"]
    )
    digest_matches = prefix_matches.select(
        "*", F.explode("rules").alias("rule")
    ).filter(F.col("rule.digest") == F.col("digest"))
    best_matches = digest_matches.groupBy("host", "path").agg(
        F.max("rule").alias("winner")
    )
    return salted_join(
        parsed_urls, best_matches, ["host", "path"], spread_by=["page_id"]
    ).select(
        "page_id",
        "host",
        "path",
        F.col("winner.text").alias("rule"),
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _url_digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _build_rule_lookup(rules: DataFrame, hash_prefix: Column) -> Lookup:
    """Build a lookup from each hash prefix to the few rules that share it, as structs that sort by precedence."""
    rule_text = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_text).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule_text.alias("text"),
        "digest",
    )
    hashed_rules = rules.withColumn("digest", _url_digest(F.col("host"), F.col("path")))
    return Lookup.computed(
        hashed_rules.groupBy(hash_prefix).agg(F.collect_set(rule).alias("rules")),
        "prefix",
    )


def _expression_digests(rules: DataFrame) -> Column:
    """Hash a URL's (host suffix, path prefix) pairs, using only label counts and path lengths found in the rules."""
    ends_with_slash = F.col("path").endswith("/")
    path_length = F.length("path")
    rule_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(ends_with_slash, path_length)),
        F.collect_set(F.when(~ends_with_slash, path_length)),
    ).first()
    label_counts, slash_lengths, other_lengths = (
        typed_literal(sorted(values), "array<int>") for values in rule_lengths
    )

    host, path = F.col("host"), F.col("path")
    last_labels = F.transform(
        label_counts, lambda n: F.call_function("substring_index", host, F.lit("."), -n)
    )
    suffixes = F.array_distinct(last_labels)
    prefix_lengths = F.array_union(
        F.filter(slash_lengths, lambda n: F.substring(path, n, 1) == "/"),
        F.filter(other_lengths, lambda n: n <= F.length(path)),
    )

    def build_digests(lengths: Column) -> Column:
        return F.transform(
            suffixes,
            lambda suffix: F.transform(
                lengths, lambda n: _url_digest(suffix, F.substring(path, 1, n))
            ),
        )

    return F.flatten(bind(prefix_lengths, build_digests))
