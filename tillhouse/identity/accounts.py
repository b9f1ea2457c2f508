"""Rule-based matching on names and emails to find accounts that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.functions.text import folded, is_non_empty, normalize_email
from tillhouse.operators.components import connected_components
from tillhouse.operators.edits import find_one_edit_pairs
from tillhouse.operators.joins import Lookup
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import get_current_profiles, spend_by_customer

_NAME_COLUMNS = ("last_name", "first_name")


def _bucket_accounts(accounts: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Hash each name's accounts into buckets. The ``bundles`` column of ``name_counts`` gives the bucket count."""
    with_bucket_counts = (
        Lookup(name_counts.filter(F.col("bundles") > 1), _NAME_COLUMNS)
        .attach(accounts)
        .fillna({"bundles": 1})
    )
    bucket = F.pmod(F.xxhash64("customer_id"), "bundles").alias("bundle")
    return with_bucket_counts.groupBy(*_NAME_COLUMNS, bucket).agg(
        F.collect_list(F.struct("customer_id", "address")).alias("accounts")
    )


def _build_bucket_pairs(name_counts: DataFrame) -> DataFrame:
    """Build the bucket pairs whose names are within edit distance 1, spread across all shuffle partitions."""
    num_partitions = shuffle_partitions(name_counts.sparkSession)
    exact_matches = name_counts.filter(F.col("holders") > 1).select(
        F.struct("*").alias("one"), F.struct("*").alias("other")
    )
    pairs = exact_matches.unionByName(
        find_one_edit_pairs(name_counts, "first_name", within=["last_name"])
    )
    for side in ("one", "other"):
        pairs = pairs.withColumn(
            f"{side}_bundle",
            F.explode(F.sequence(F.lit(0), F.col(f"{side}.bundles") - 1)),
        )
        pairs = pairs.repartition(num_partitions, *pairs.columns)
    first_names = [
        F.col(f"{side}.first_name").alias(f"{side}_name") for side in ("one", "other")
    ]
    return pairs.select("one.last_name", *first_names, "one_bundle", "other_bundle")


def find_similar_name_pairs(profiles: DataFrame, bundle_size: int = 256) -> DataFrame:
    """Find all customer pairs with the same last name and first names within edit distance 1.

    Matching runs on distinct names, so only customer pairs that belong in the result are generated.
    To avoid skew, very common names are split into buckets and the bucket pairs are spread across all tasks.
    """
    accounts = materialize(
        get_current_profiles(profiles)
        .select(
            "customer_id",
            *[folded(column).alias(column) for column in _NAME_COLUMNS],
            normalize_email("email").alias("address"),
        )
        .filter(is_non_empty("first_name") & is_non_empty("last_name"))
    )
    account_count = F.count("*")
    name_counts = materialize(
        accounts.groupBy(*_NAME_COLUMNS).agg(
            account_count.alias("holders"),
            F.ceil(account_count / bundle_size).alias("bundles"),
        )
    )
    bucket_lookup = Lookup(
        _bucket_accounts(accounts, name_counts), [*_NAME_COLUMNS, "bundle"]
    )
    pairs = _build_bucket_pairs(name_counts)
    for side in ("one", "other"):
        pairs = bucket_lookup.attach(
            pairs,
            is_hot=F.lit(False),
            first_name=f"{side}_name",
            bundle=f"{side}_bundle",
            accounts=side,
        )

    left_id = F.col("one.customer_id")
    right_id = F.col("other.customer_id")
    distance = (F.col("one_name") != F.col("other_name")).cast("int")
    return (
        pairs.withColumn("one", F.explode("one"))
        .withColumn("other", F.explode("other"))
        .filter((distance == 1) | (left_id < right_id))
        .select(
            F.least(left_id, right_id).alias("customer_id_a"),
            F.greatest(left_id, right_id).alias("customer_id_b"),
            distance.alias("distance"),
            F.coalesce(
                F.col("one.address") == F.col("other.address"), F.lit(False)
            ).alias("same_email"),
        )
    )


def cluster_by_email(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Cluster accounts by shared email and return each customer's cluster ID, size and total spending.

    All profile versions are considered. Accounts that share an email are linked to the smallest customer
    ID among them rather than pairwise, so an email shared by n accounts produces n edges.
    """
    accounts = materialize(
        profiles.select(
            "customer_id", normalize_email("email").alias("address")
        ).distinct()
    )
    accounts_with_email = accounts.dropna()
    shared_emails = (
        accounts_with_email.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(F.col("first_holder") != F.col("last_holder"))
    )
    edges = (
        Lookup(shared_emails, ["address"])
        .attach(accounts_with_email, "inner")
        .select("customer_id", "first_holder")
    )
    customers = (
        accounts.select("customer_id")
        .distinct()
        .join(spend_by_customer(transactions), "customer_id", "left")
    )
    members = materialize(connected_components(customers, "customer_id", edges))
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        money.cents_to_amount(F.sum("cents")).alias("cluster_spending"),
    )
    return (
        Lookup(clusters, ["component"])
        .attach(members.select("customer_id", "component"))
        .drop("component")
    )
