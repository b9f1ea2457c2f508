"""URL filtering with allow and block rules on host suffixes and path prefixes.

Each URL is expanded into the expressions a rule could match: a suffix of its host followed by a prefix of
its path. These are joined to the rules on the first 32 bits of their SHA-256, since the hash prefixes can be
broadcast even when the rules are far too large. The few candidate matches are verified against the full
digest, and the highest-precedence rule determines the verdict.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import packed, unpack_columns
from tillhouse.operators.columns import with_column_once
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_url_expression(host: Column, path: Column) -> Column:
    """Return the SHA-256 digest of a host and path, delimited by ``#`` because neither can contain it."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _digest_prefix() -> Column:
    return F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules with their ``digest`` and a ``ruling`` struct that sorts by precedence."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return rules.filter(
        host.isNotNull() & F.col("verdict").isin("allow", "block")
    ).select(
        _hash_url_expression(host, path).alias("digest"),
        precedence.alias("ruling"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _expand_url_expressions(
    stems: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode into one ``digest`` row per host suffix and path prefix, using only lengths found in the rules."""
    suffixes = [F.substring_index("host_stem", ".", -count) for count in label_counts]
    prefixes = F.transform(
        F.lit(path_lengths), lambda length: F.left("path_stem", length)
    )
    expanded = stems.withColumn(
        "suffix", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    expanded = expanded.withColumn("prefix", F.explode(F.array_distinct(prefixes)))
    return with_column_once(
        expanded, "digest", _hash_url_expression(F.col("suffix"), F.col("prefix"))
    ).drop("suffix", "prefix")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: Literal["allow", "block"] = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lowercased, and the path continues
    up to ``?`` or ``#``. A rule (see ``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix
    of the URL's. The longest rule takes precedence, then the longer host, then ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null, empty or missing ``://`` has an empty host and path. Expressions per URL are bounded
    regardless of its length. Duplicate rows are preserved, and empty input returns no rows. Output columns replace
    input columns of the same name. A rule's null path is treated as empty; rules without a host or a valid
    verdict are ignored.
    """
    hashed_rules = materialize(_hash_rules(rules))
    rule_lengths = hashed_rules.agg(
        F.collect_set("labels"), F.collect_set("path_length")
    ).first()
    label_counts, path_lengths = (sorted(lengths) or [0] for lengths in rule_lengths)
    hash_prefix_lookup = Lookup(
        hashed_rules.select(_digest_prefix().alias("short_hash")).distinct(),
        ["short_hash"],
    )
    rule_lookup = Lookup(
        hashed_rules.groupBy("digest").agg(F.max("ruling").alias("ruling")), ["digest"]
    )

    # Truncate URLs to the longest rule host and path, then deduplicate, so a large site doesn't become a hot key.
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    stem_cols = {
        "host_stem": F.substring_index("host", ".", -label_counts[-1]),
        "path_stem": F.substring("path", 1, path_lengths[-1]),
    }
    parsed = packed(pages, host=_lower_ascii(host), path=path).withColumns(stem_cols)

    expressions = _expand_url_expressions(
        parsed.select(*stem_cols).distinct(), label_counts, path_lengths
    )
    candidates = hash_prefix_lookup.attach(
        expressions.withColumn("short_hash", _digest_prefix()), "left_semi"
    )
    best_matches = Lookup(
        rule_lookup.attach(candidates, "inner")
        .groupBy(*stem_cols)
        .agg(F.max("ruling").alias("ruling")),
        list(stem_cols),
    )
    output_cols = {
        "rule": F.col("ruling.rule"),
        "verdict": F.coalesce("ruling.verdict", F.lit(default)),
    }
    return unpack_columns(
        best_matches.attach(parsed).withColumns(output_cols),
        "host",
        "path",
        *output_cols
    )
