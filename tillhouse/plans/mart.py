"""Publish the warehouse for downstream tools as catalog tables and a sales star schema."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import dates, money
from tillhouse.functions.text import is_non_empty
from tillhouse.operators.joins import Lookup
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.plans import gold
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, read_table
from tillhouse.warehouse import get_current_profiles

# Maps each dimension of the star schema to its natural key column.
_DIMENSIONS = {"customer": "customer_id", "category": "category", "date": "sale_date"}


def _describe_table(spark: SparkSession, database: str, table_name: str) -> DataFrame:
    df = spark.table(f"{database}.{table_name}")

    def build_column_stats(name: str, data_type: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            (
                money.total(name)
                if data_type == "double"
                else F.lit(None).cast("double")
            ).alias("column_sum"),
        )

    stats = df.agg(
        F.array(
            *[build_column_stats(name, data_type) for name, data_type in df.dtypes]
        ).alias("columns")
    )
    return stats.select(F.lit(table_name).alias("table_name"), F.inline("columns"))


def publish_warehouse(
    spark: SparkSession, profiles: str, transactions: str, database: str
) -> DataFrame:
    """Publish both clean tables and the three reports as catalog tables in ``database``.

    Existing tables are fully overwritten, regardless of who created them. Returns one row of statistics
    per column, computed by reading the tables back through the catalog.
    """

    def publish_table(source: str, schema: str, target: str) -> None:
        Table(spark, target).replace(read_table(spark, source, schema))

    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    silver_steps = {
        "profiles": partial(publish_table, profiles, schemas.PROFILES_SCHEMA),
        "transactions": partial(
            publish_table, transactions, schemas.TRANSACTIONS_SCHEMA
        ),
    }
    transactions_table = f"{database}.transactions"
    gold_steps = {
        "customer_totals": partial(
            gold.publish_totals, spark, transactions_table, "customer_id"
        ),
        "category_totals": partial(
            gold.publish_totals, spark, transactions_table, "category"
        ),
        "customer_spending": partial(
            gold.publish_spending, spark, f"{database}.profiles", transactions_table
        ),
    }
    for layer in (silver_steps, gold_steps):
        run_concurrently(
            spark,
            *[partial(step, f"{database}.{name}") for name, step in layer.items()],
        )
    return reduce(
        DataFrame.union,
        [_describe_table(spark, database, name) for name in silver_steps | gold_steps],
    )


def _assign_surrogate_keys(
    members: DataFrame, table: Table, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Return existing and new dimension members, preserving existing surrogate keys and assigning new ones in sequence."""
    existing_members = table.read_or_empty(
        members.select(natural_key, F.lit(0).cast("long").alias(surrogate_key)).schema
    ).select(natural_key, surrogate_key)
    all_members = members.unionByName(existing_members, allowMissingColumns=True)
    all_members = materialize(
        all_members.groupBy(natural_key).agg(F.max(surrogate_key).alias(surrogate_key))
    )
    next_key = all_members.agg(F.zeroifnull(F.max(surrogate_key) + 1)).first()[0]
    new_members = with_running_aggregates(
        all_members.filter(F.col(surrogate_key).isNull()),
        [],
        [natural_key],
        {surrogate_key: RunningAggregate("sum", F.lit(1), "previous")},
    )
    return all_members.dropna(subset=surrogate_key).union(
        new_members.withColumn(surrogate_key, F.col(surrogate_key) + next_key)
    )


def publish_star_schema(
    spark: SparkSession, profiles: str, transactions: str, target: str
) -> DataFrame:
    """Write ``fact_sales`` and the dimensions ``dim_customer``, ``dim_category`` and ``dim_date`` under ``target``.

    Surrogate keys are stable across runs, even if a member disappears from the source. Key 0 is the unknown member,
    used for sales with a null or empty value or an invalid date. Returns the facts joined to their dimensions.
    """
    customer_id, category = (
        F.nullif(F.col(name), F.lit("")).alias(name)
        for name in ("customer_id", "category")
    )
    sale_date = dates.leading_date("transaction_date").alias("sale_date")
    sales = read_table(spark, transactions, schemas.TRANSACTIONS_SCHEMA)
    sales = sales.select("transaction_id", customer_id, category, sale_date, "amount")
    natural_keys = list(_DIMENSIONS.values())
    dimension_values = materialize(
        sales.groupingSets([[name] for name in natural_keys], *natural_keys).count()
    )
    current_profiles = get_current_profiles(
        read_table(spark, profiles, schemas.PROFILES_SCHEMA)
    ).filter(is_non_empty("customer_id"))

    def publish_dimension(name: str, natural_key: str) -> DataFrame:
        unknown_member = spark.range(1, numPartitions=1).select(F.lit(None))
        members = dimension_values.select(natural_key).union(unknown_member)
        table = Table(spark, f"{target}/dim_{name}")
        if name != "customer":
            return table.replace(
                _assign_surrogate_keys(members, table, natural_key, f"{name}_key")
            ).read()
        keyed_members = _assign_surrogate_keys(
            members.union(current_profiles.select(natural_key)),
            table,
            natural_key,
            f"{name}_key",
        )
        enriched_members = keyed_members.join(
            current_profiles.select(
                natural_key, F.lit(True).alias("has_profile"), "email"
            ),
            natural_key,
            "left",
        )
        return table.replace(enriched_members.fillna({"has_profile": False})).read()

    dimensions = run_concurrently(
        spark, *[partial(publish_dimension, *spec) for spec in _DIMENSIONS.items()]
    )
    surrogate_keys = [f"{name}_key" for name in _DIMENSIONS]
    for dimension, natural_key, surrogate_key in zip(
        dimensions, natural_keys, surrogate_keys
    ):
        sales = (
            Lookup(dimension.select(natural_key, surrogate_key), [natural_key])
            .attach(sales)
            .drop(natural_key)
        )
    facts = (
        Table(spark, f"{target}/fact_sales")
        .replace(sales.select("transaction_id", *surrogate_keys, "amount"))
        .read()
    )
    for dimension, surrogate_key in zip(dimensions, surrogate_keys):
        facts = Lookup(dimension, [surrogate_key]).attach(facts, "inner")
    return facts.select(
        "transaction_id",
        *surrogate_keys,
        "customer_id",
        "has_profile",
        "email",
        "category",
        "sale_date",
        "amount",
    )
