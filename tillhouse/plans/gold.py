"""The gold layer: spending totals, published as tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions import money
from tillhouse.sources.tables import Table, read_table

# Aggregate both sides before the join, so even the highest-volume customer contributes a single row.
# A profile stored n times reports n times its spending, matching the result of joining before aggregating.
# Using <=> gives the join its own shuffles, which lets Spark split a skewed id with many profile versions.
SPENDING_REPORT_SQL = """
WITH profile AS (
    SELECT customer_id, first_name, last_name, email, signup_date, year, month, day, count(*) AS copies
    FROM {profiles}
    GROUP BY ALL
),
spent AS (
    SELECT customer_id, sum(cents) AS cents
    FROM {transactions}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT profile.* EXCEPT (copies), round(round(cents * copies, 6)) / 100 AS total_spending
FROM profile LEFT JOIN spent ON profile.customer_id <=> spent.customer_id
"""


def totals_by(transactions: DataFrame, column: str) -> DataFrame:
    """Sum transaction amounts by ``column``. Nulls form their own group."""
    return transactions.groupBy(column).agg(money.total().alias("total_amount"))


def customer_spending(
    profiles: DataFrame, transactions: DataFrame, report: str = SPENDING_REPORT_SQL
) -> DataFrame:
    """Return each distinct profile with its ``total_spending``, which is null for customers with no transactions.

    ``report`` is a Spark SQL query over ``{profiles}`` and ``{transactions}``. The latter has an
    additional ``cents`` column so that amounts can be summed exactly.
    """
    return profiles.sparkSession.sql(
        report,
        profiles=profiles,
        transactions=transactions.withColumn("cents", money.cents()),
    )


def publish_totals(
    spark: SparkSession, transactions: str, column: str, target: str
) -> DataFrame:
    """Overwrite ``target`` with the totals of the ``transactions`` table by ``column``, and return its rows."""
    totals = totals_by(
        read_table(spark, transactions, schemas.TRANSACTIONS_SCHEMA), column
    )
    return Table(spark, target).replace(totals).read()


def publish_spending(
    spark: SparkSession,
    profiles: str,
    transactions: str,
    target: str,
    report: str = SPENDING_REPORT_SQL,
) -> DataFrame:
    """Overwrite ``target`` with the spending report, and return its rows by descending ``total_spending``."""
    spending = customer_spending(
        read_table(spark, profiles, schemas.PROFILES_SCHEMA),
        read_table(spark, transactions, schemas.TRANSACTIONS_SCHEMA),
        report,
    )
    # Without tiebreakers, all customers with no transactions would share a sort key and be sorted by a single task.
    tiebreakers = [name for name in spending.columns if name != "total_spending"]
    return (
        Table(spark, target)
        .replace(spending)
        .read()
        .orderBy(F.desc_nulls_last("total_spending"), *tiebreakers)
    )


def publish_query(
    spark: SparkSession, query: str, target: str, /, **tables: str
) -> DataFrame:
    """Overwrite ``target`` with a Spark SQL query's result. ``{alias}`` refers to the table passed as ``alias``."""
    inputs = {alias: read_table(spark, name) for alias, name in tables.items()}
    return Table(spark, target).replace(spark.sql(query, **inputs)).read()
