"""Entity resolution: link accounts to persons with a learned match model and build each person's golden record.

Uses the Fellegi-Sunter model ("A theory for record linkage", 1969). First name, last name and email are each
compared as an exact match, a near match or a mismatch. The probability of chance agreement (u) comes from
the frequency of each value and of the full name, so placeholders and common names carry little weight.
The probability of agreement for a true match (m) is learned from the candidates by expectation maximisation.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE
from tillhouse.functions.dates import leading_date
from tillhouse.functions.text import folded, is_non_empty, normalize_email
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.edits import find_one_edit_pairs
from tillhouse.operators.joins import Lookup
from tillhouse.quality.formats import parse_quoted_profiles
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

FIELDS = ("first_name", "last_name", "email")

# Agreement levels for a single field. A missing value is no evidence for or against a match.
_EQUAL, _NEAR, _DIFFERENT, _MISSING = range(4)

# Blocking selects pairs that agree, so candidates understate how often true matches disagree (e.g. after
# a name change). To compensate, this fraction of the matches is added to each level as a pseudocount.
_UNSEEN_SHARE = 0.01

# An email shared by more persons than this is treated as a placeholder and excluded from golden records.
_MAX_EMAIL_PERSONS = 10

# Keys for frequency counts. The full name is counted too, because first and last names are not independent.
_FREQUENCY_KEYS = {
    **{field: (field,) for field in FIELDS},
    "name": ("first_name", "last_name"),
    "all": FIELDS,
}

# Accounts in a block are compared with a single representative: the key alone gives the same evidence against
# the representative as between any two members. Pairs that share more than the key are also generated
# by a more specific blocking key or by fuzzy blocking.
_BLOCKING_KEYS = (
    ("email",),
    ("email", "first_name"),
    ("email", "last_name"),
    ("first_name", "last_name"),
    FIELDS,
)

# Each entry is (field that may contain a typo, field that must match exactly).
_FUZZY_BLOCKING_KEYS = (
    ("first_name", "last_name"),
    ("last_name", "first_name"),
    ("email", "first_name"),
    ("email", "last_name"),
)


@dataclass(frozen=True)
class EntityResolutionResult:
    """``members`` maps each customer_id to a person_id; ``persons`` holds one golden record per person_id."""

    members: DataFrame
    persons: Lookup

    def by_account(self) -> DataFrame:
        """Return every account joined to its person's golden record."""
        return self.persons.attach(self.members)


@dataclass(frozen=True)
class MatchModel:
    """Prior log odds that two random accounts match, and the log m-probability for each field and agreement level."""

    prior: float
    agreement: np.ndarray

    def log_odds(self) -> Column:
        log_m_probs = [
            F.get(F.lit(self.agreement[i].tolist()), F.col(field))
            for i, field in enumerate(FIELDS)
        ]
        return self.prior + sum(log_m_probs) - F.col("log_chance")


def get_profile_versions(profiles: DataFrame, lines: DataFrame) -> DataFrame:
    """Union the stored and landed profile versions. Lines are parsed with quote handling and headers are dropped."""
    is_header = F.lower("customer_id").endswith(PROFILE.key) | F.col(
        "customer_id"
    ).startswith("#")
    landed = parse_quoted_profiles(lines).filter(~is_header)
    versions = profiles.select(*PROFILE.fields).unionByName(
        landed.select(*PROFILE.fields)
    )
    return versions.filter(is_non_empty("customer_id")).select(
        "customer_id",
        *[
            F.nullif(F.trim(name), F.lit("")).alias(name)
            for name in ("first_name", "last_name")
        ],
        normalize_email("email").alias("email"),
        leading_date("signup_date").alias("date"),
    )


def _build_variants(versions: DataFrame) -> DataFrame:
    """Return each account's distinct normalised profiles, with 64-bit ``account`` and ``variant`` hashes."""
    variants = versions.select(
        "customer_id", *[folded(field).alias(field) for field in FIELDS]
    ).distinct()
    hashes = {
        "account": F.xxhash64("customer_id"),
        "variant": F.xxhash64("customer_id", *FIELDS),
    }
    return materialize(variants.withColumns(hashes))


def _key(*fields: str) -> Column:
    """Hash the given fields into a key, or return null if any of them is null."""
    return F.when(
        F.concat(*fields).isNotNull(), F.xxhash64(F.lit(",".join(fields)), *fields)
    )


def _count_common_values(variants: DataFrame) -> Lookup:
    """Count distinct accounts (``holders``) per value, keeping values shared by more than two accounts."""
    values = F.array(*[_key(*fields) for fields in _FREQUENCY_KEYS.values()])
    account_values = variants.select(
        F.explode(values).alias("value"), "account"
    ).dropna()
    value_counts = account_values.groupBy("value").agg(
        F.count_distinct("account").alias("holders")
    )
    return Lookup(value_counts.filter(F.col("holders") > 2), ["value"])


def _generate_candidate_pairs(variants: DataFrame) -> DataFrame:
    """Return hash pairs (``one``, ``other``) of variants that share a block or are one edit apart in a field."""
    blocking_keys = F.array(*[_key(*fields) for fields in _BLOCKING_KEYS])
    block_members = variants.select(
        F.explode(blocking_keys).alias("block"),
        "account",
        F.col("variant").alias("one"),
    ).dropna()
    blocks = block_members.groupBy("block").agg(
        F.min("one").alias("other"),
        (F.min("account") != F.max("account")).alias("is_shared"),
    )
    fuzzy_keys = [
        F.struct(
            F.lit(i).alias("typo"),
            F.col(fuzzy_field).alias("text"),
            F.col(exact_field).alias("same"),
        )
        for i, (fuzzy_field, exact_field) in enumerate(_FUZZY_BLOCKING_KEYS)
    ]
    fuzzy_groups = (
        variants.select("variant", F.inline(F.array(*fuzzy_keys)))
        .dropna()
        .groupBy("typo", "same", "text")
    )
    representatives, fuzzy_values = run_concurrently(
        variants.sparkSession,
        lambda: Lookup(blocks.filter("is_shared"), ["block"]),
        lambda: materialize(fuzzy_groups.agg(F.min("variant").alias("variant"))),
    )
    fuzzy_pairs = find_one_edit_pairs(
        fuzzy_values, "text", within=["typo", "same"]
    ).select("one.variant", "other.variant")
    pairs = (
        representatives.attach(block_members, "inner")
        .select("one", "other")
        .union(fuzzy_pairs)
    )
    return materialize(pairs.filter(F.col("one") != F.col("other")).distinct())


def _enrich_candidates(
    candidates: DataFrame, variants: DataFrame, value_counts: Lookup
) -> DataFrame:
    """Replace each hash in the candidate pairs with a struct of the variant's values and their frequencies."""
    candidate_variants = variants.join(
        candidates.select(F.stack(F.lit(2), "one", "other").alias("variant")),
        "variant",
        "semi",
    )
    candidate_variants = candidate_variants.withColumns(
        {f"{name}_key": _key(*fields) for name, fields in _FREQUENCY_KEYS.items()}
    )
    for name in _FREQUENCY_KEYS:
        candidate_variants = value_counts.attach(
            candidate_variants, value=f"{name}_key", holders=f"{name}_holders"
        )
    details = F.struct(
        "customer_id", *FIELDS, *[f"{name}_holders" for name in _FREQUENCY_KEYS]
    ).alias("details")
    lookup = Lookup(candidate_variants.select("variant", details), ["variant"])
    pairs = candidates.toDF("one_hash", "other_hash")
    for side in ("one", "other"):
        pairs = lookup.attach(pairs, variant=f"{side}_hash", details=side)
    return pairs.select("one", "other")


def _agreement_level(field: str) -> Column:
    """Return a pair's agreement level on a field. A near match is a single edit or two swapped characters."""
    left = F.col(f"one.{field}")
    right = F.col(f"other.{field}")
    edit_distance = F.levenshtein(left, right, 2)
    same_characters = F.sort_array(F.split(left, "")) == F.sort_array(
        F.split(right, "")
    )
    return (
        F.when(left.isNull() | right.isNull(), _MISSING)
        .when(left == right, _EQUAL)
        .when((edit_distance == 1) | ((edit_distance == 2) & same_characters), _NEAR)
        .otherwise(_DIFFERENT)
    )


def _compare_candidates(candidates: DataFrame, account_count: int) -> DataFrame:
    """Compute agreement levels per account pair, keeping the variant pair least likely to agree by chance."""

    def adjusted_frequency(side: str, name: str) -> Column:
        """Count accounts with this value, excluding those that agree on all fields so duplicates don't inflate it."""
        return F.col(f"{side}.{name}_holders") - F.coalesce(
            f"{side}.all_holders", F.lit(2)
        )

    def log_u_probability(name: str) -> Column:
        frequency = (
            F.greatest(
                adjusted_frequency("one", name),
                adjusted_frequency("other", name),
                F.lit(0),
            )
            + 1
        )
        agrees = F.greatest(F.lit(_EQUAL), *_FREQUENCY_KEYS[name]) <= _NEAR
        return F.when(agrees, F.log(frequency / max(account_count - 1, 1))).otherwise(
            0.0
        )

    # Treat first and last name as independent if only this pair has the full name. Otherwise use the
    # full name's observed frequency as a lower bound.
    independent_log_u = log_u_probability("first_name") + log_u_probability("last_name")
    is_common = F.greatest("one.name_holders", "other.name_holders").isNotNull()
    names_agree = F.greatest("first_name", "last_name") <= _NEAR
    total_log_u = F.greatest(
        independent_log_u, F.when(is_common & names_agree, log_u_probability("name"))
    ) + log_u_probability("email")

    id_cols = ("one.customer_id", "other.customer_id")
    pairs = (
        candidates.filter(F.col(id_cols[0]) != F.col(id_cols[1]))
        .withColumns({field: _agreement_level(field) for field in FIELDS})
        .withColumns(
            {
                "a": F.least(*id_cols),
                "b": F.greatest(*id_cols),
                "log_chance": total_log_u,
            }
        )
        .drop("one", "other")
    )
    return materialize(keep_first(pairs, ["a", "b"], ["log_chance", *FIELDS]))


def _fit_match_model(
    pairs: DataFrame, account_count: int, iterations: int = 50
) -> MatchModel:
    """Fit the model by EM on pair counts per agreement pattern and rounded ``log_chance``, which bounds the collect."""
    histogram = np.array(
        pairs.groupBy(*FIELDS, F.round("log_chance", 1)).count().collect(), dtype=float
    ).reshape(-1, 5)
    levels = histogram[:, :3].astype(int)
    log_u = histogram[:, 3]
    counts = histogram[:, 4]
    expected_matches = counts / 2
    for _ in range(iterations):
        pseudocount = 1 + _UNSEEN_SHARE * expected_matches.sum()
        level_counts = np.array(
            [
                np.bincount(column, expected_matches, _MISSING + 1)[:_MISSING]
                + pseudocount
                for column in levels.T
            ]
        )
        log_m_probs = np.pad(
            np.log(level_counts / level_counts.sum(axis=1, keepdims=True)),
            ((0, 0), (0, 1)),
        )
        prior = np.log(
            (expected_matches.sum() + 1) / (account_count * (account_count - 1) / 2 + 1)
        )
        log_odds = (
            prior + log_m_probs[np.arange(len(FIELDS)), levels].sum(axis=1) - log_u
        )
        expected_matches = counts / (1 + np.exp(-log_odds))
    return MatchModel(float(prior), log_m_probs)


def _build_golden_records(versions: DataFrame) -> DataFrame:
    """Select each person's most frequent names (to discard typos), latest non-placeholder email and earliest signup."""
    name_counts = (
        versions.unpivot(
            ["person_id", "date"], ["first_name", "last_name"], "field", "value"
        )
        .dropna(subset="value")
        .groupBy("person_id", "field", F.lower("value"))
        .agg(
            F.count("*").alias("votes"),
            F.max("date").alias("date"),
            F.max(F.struct(F.col("value") == F.initcap("value"), "value"))[
                "value"
            ].alias("value"),
        )
    )
    names = name_counts.groupBy("person_id").agg(
        *[
            F.max(F.when(F.col("field") == name, F.struct("votes", "date", "value")))[
                "value"
            ].alias(name)
            for name in ("first_name", "last_name")
        ]
    )
    email_counts = (
        versions.dropna(subset="email")
        .groupBy("email")
        .agg(F.count_distinct("person_id").alias("persons"))
    )
    flagged_versions = Lookup(
        email_counts.filter(F.col("persons") > _MAX_EMAIL_PERSONS), ["email"]
    ).attach(versions)
    has_valid_email = F.col("email").isNotNull() & F.col("persons").isNull()
    person_details = flagged_versions.groupBy("person_id").agg(
        F.count_distinct("customer_id").alias("accounts"),
        F.max(F.when(has_valid_email, F.struct("date", "email")))["email"].alias(
            "email"
        ),
        F.min("date").alias("first_signup"),
    )
    return person_details.join(names, "person_id", "left").select(
        "person_id", "accounts", *FIELDS, "first_signup"
    )


def resolve_persons(
    versions: DataFrame, min_probability: float = 0.5
) -> EntityResolutionResult:
    """Transitively cluster accounts from :func:`get_profile_versions` that match with at least ``min_probability``.

    The person_id is the smallest customer_id in the cluster.
    """
    versions = materialize(versions.distinct())
    variants = _build_variants(versions)
    accounts = versions.select("customer_id").distinct()
    account_count, value_counts, candidates = run_concurrently(
        versions.sparkSession,
        accounts.count,
        lambda: _count_common_values(variants),
        lambda: _generate_candidate_pairs(variants),
    )
    pairs = _compare_candidates(
        _enrich_candidates(candidates, variants, value_counts), account_count
    )
    is_match = _fit_match_model(pairs, account_count).log_odds() >= float(
        np.log(min_probability / (1 - min_probability))
    )

    components = materialize(
        connected_components(
            accounts, "customer_id", pairs.filter(is_match).select("a", "b")
        )
    )
    person_ids = Lookup(
        components.groupBy("component").agg(F.min("customer_id").alias("person_id")),
        ["component"],
    )
    members = Lookup(person_ids.attach(components).drop("component"), ["customer_id"])
    return EntityResolutionResult(
        members.rows,
        Lookup(_build_golden_records(members.attach(versions)), ["person_id"]),
    )
