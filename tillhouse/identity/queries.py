"""Entity resolution jobs that run on a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.identity import accounts, master, spellings
from tillhouse.sources import snapshot


def near_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with identical last names and similar first names."""
    return accounts.find_similar_name_pairs(snapshot.profiles(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by any email they have ever shared and report each cluster's spend."""
    return accounts.cluster_by_email(
        snapshot.profiles(spark, data_dir), snapshot.transactions(spark, data_dir)
    )


def category_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled categories under their most common spelling."""
    return spellings.group_category_spellings(snapshot.transactions(spark, data_dir))


def customer_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person by probabilistic matching and attach that person's golden record."""
    stored = snapshot.profiles(spark, data_dir)
    landed = snapshot.read(spark, data_dir, "profile_lines")
    return master.resolve_persons(
        master.get_profile_versions(stored, landed)
    ).by_account()
