"""URL filtering by allow and block rules on hosts and paths, using only built-in expressions.

Suffix and prefix matching is rewritten as an equi-join. Each URL is expanded into lookup expressions
of one host suffix and one path prefix, only at the lengths that occur in the rules. These are first
joined to four-byte prefixes of the rules' SHA-256 digests, a table that can still be broadcast when
the rules themselves are far too large. The few remaining candidates are verified by their full digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.expressions import ascii_lower
from termloom.llm.sieves import bloom_filtered_lookup
from termloom.operators.joins import SizedFrame, SkewedRows, materialize_sized
from termloom.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
SHORT_HASH_DIGITS = 8
URL_KEY_COLUMNS = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``, using ``(host, path, verdict)`` rules.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows it up to ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. A rule matches its host and all
    subdomains if the URL's path starts with the rule's path. The longest rule takes precedence, then
    the one with the longer host, and ``block`` overrides ``allow`` for the same host and path. If no
    rule matches, ``rule`` is null and ``verdict`` is ``default``.

    A null rule path is treated as empty and so matches every path. A rule without a host or a verdict
    is ignored, and an unknown verdict raises an error. URLs may be of any length, duplicate rows are
    preserved and evaluated independently, and either table may be empty.
    """
    added_cols = ["host", "path", "rule", "verdict"]
    parsed = _parse_urls(pages.drop(*added_cols))
    matches = materialize_sized(
        _match_rules(parsed.select(URL_KEY_COLUMNS), _hash_rules(rules)), "url-verdicts"
    )
    joined = bloom_filtered_lookup(parsed, URL_KEY_COLUMNS, matches, "left")
    return joined.fillna(_validate_default_verdict(default), ["verdict"]).select(
        "row.*", *added_cols
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows, with all columns unchanged.

    Only the URL keys whose verdict differs from ``default`` are joined back, so most rows are never shuffled.
    """
    parsed = _parse_urls(pages)
    matches = _match_rules(parsed.select(URL_KEY_COLUMNS), _hash_rules(rules))
    overrides = materialize_sized(
        matches.filter(F.col("verdict") != _validate_default_verdict(default)).select(
            URL_KEY_COLUMNS
        ),
        "url-verdicts",
    )
    return bloom_filtered_lookup(
        parsed,
        URL_KEY_COLUMNS,
        overrides,
        "left_anti" if default == ALLOW else "left_semi",
    ).select("row.*")


def _validate_default_verdict(default: str) -> str:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
    return default


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Return ``(row, host, path)``, with the original columns packed into the ``row`` struct."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    return parsed.withColumn("host", ascii_lower(F.col("host")))


def _hash_rules(rules: DataFrame) -> SizedFrame:
    """Return ``(digest, rule_host, rule_path, verdict)``, deduplicated by host and path."""
    host = ascii_lower(F.col("host")).alias("rule_host")
    path = F.coalesce("path", F.lit("")).alias("rule_path")
    verdict_error = F.raise_error(
        F.concat(F.lit("unknown verdict in a URL rule: "), "verdict")
    )
    is_block = F.when(
        F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict") == BLOCK
    ).otherwise(verdict_error)
    verdict = F.when(F.bool_or(is_block), BLOCK).otherwise(ALLOW).alias("verdict")
    deduplicated = (
        rules.filter("host <> '' AND verdict IS NOT NULL")
        .groupBy(host, path)
        .agg(verdict)
    )
    return materialize_sized(
        deduplicated.withColumn(
            "digest", _hash_host_path(F.col("rule_host"), F.col("rule_path"))
        ),
        "url-rules",
    )


def _match_rules(url_keys: DataFrame, rules: SizedFrame) -> DataFrame:
    """Return ``(host, path, rule, verdict)`` with the best rule for each distinct URL key that has a match."""
    short_hash = (
        F.conv(F.substring("digest", 1, SHORT_HASH_DIGITS), 16, 10)
        .cast("long")
        .alias("short_hash")
    )
    expressions = SkewedRows(
        _expand_lookup_expressions(url_keys, rules.frame).select("*", short_hash),
        "short_hash",
    )
    candidates = expressions.look_up(
        rules.frame.select(short_hash).distinct(), "left_semi"
    )
    matches = SkewedRows(
        materialize(candidates.drop("short_hash"), "url-suspects"), "digest"
    ).look_up(rules)

    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(F.length(rule), F.length("rule_host"))
    best_match = F.max_by(F.struct(rule.alias("rule"), "verdict"), precedence).alias(
        "winner"
    )
    return (
        matches.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "winner.*")
    )


def _expand_lookup_expressions(url_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """Return a ``(host, path, digest)`` row for each host suffix and path prefix to look up.

    Rules totalling ``n`` characters have fewer than ``sqrt(2 n) + 1`` distinct lengths.
    """
    depths, lengths = rules.agg(
        F.collect_set(_count_host_labels("rule_host")),
        F.collect_set(F.length("rule_path")),
    ).first()
    suffixes = url_keys.withColumn("depth", _explode_literals(depths)).filter(
        F.col("depth") <= _count_host_labels("host")
    )
    prefixes = suffixes.withColumn("length", _explode_literals(lengths)).filter(
        F.col("length") <= F.length("path")
    )
    digest = _hash_host_path(
        F.expr("substring_index(host, '.', -depth)"), F.left("path", "length")
    )
    return prefixes.select("host", "path", digest.alias("digest"))


def _explode_literals(values: list[int]) -> Column:
    return F.explode(
        F.expr(f"array({', '.join(map(str, sorted(values)))})").cast("array<int>")
    )


def _count_host_labels(host: str) -> Column:
    return F.size(F.split(host, r"\."))


def _hash_host_path(host: Column, path: Column) -> Column:
    """Hash the host and path joined by ``#``, a safe delimiter because neither part of a URL can contain it."""
    return F.sha2(F.concat(host, F.lit("#"), path), 256)
