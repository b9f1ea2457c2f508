"""Group spelling variants of a category so its totals are not split across them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import money
from tillhouse.operators.components import connected_components
from tillhouse.operators.edits import find_one_edit_pairs
from tillhouse.operators.joins import Lookup
from tillhouse.sources.scratch import materialize


def group_category_spellings(transactions: DataFrame, min_length: int = 5) -> DataFrame:
    """Map each category to its group's most frequent spelling, with the group's size and total amount.

    Spellings are normalised to lowercase ASCII letters and digits, then linked if they are equal, or if
    both are at least ``min_length`` long and one edit apart. Each connected component is a group.
    """
    spellings = materialize(
        transactions.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count("*").alias("transactions"), F.sum(money.cents()).alias("cents"))
        .withColumn("bare", F.lower(F.regexp_replace("category", "[^a-zA-Z0-9]", "")))
    )
    normalized = spellings.select("bare").distinct()
    edges = find_one_edit_pairs(
        normalized.filter(F.length("bare") >= min_length), "bare"
    ).select("one.bare", "other.bare")
    members = Lookup(connected_components(normalized, "bare", edges), ["bare"]).attach(
        spellings
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("transactions"), "category"))["category"].alias(
            "canonical_category"
        ),
        F.count("*").alias("group_size"),
        money.cents_to_amount(F.sum("cents")).alias("group_amount"),
    )
    return (
        Lookup(groups, ["component"]).attach(members).drop("cents", "bare", "component")
    )
