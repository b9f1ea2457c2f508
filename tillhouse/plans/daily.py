"""The daily load: raw, then both silver tables, then the three gold tables.

Each layer starts after the previous one succeeds, and any error fails the run. Each completed step writes
a marker under ``<target>/runs/<date>``, so a rerun resumes where the last run stopped. Interrupted
steps are safe to retry because each step publishes its table atomically.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import PROFILE, TRANSACTION
from tillhouse.plans import gold, landing, silver
from tillhouse.session import run_concurrently
from tillhouse.sources.deliveries import (
    explode_lines,
    read_lines,
    reassemble_split_lines,
)
from tillhouse.sources.storage import Location
from tillhouse.sources.tables import Table

log = logging.getLogger(__name__)

Layer = Literal["raw", "silver", "gold"]
LAYERS = get_args(Layer)

# Valid UTF-8 text cannot start with these bytes.
_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class LandedLines:
    """The location of each feed's lines, for a source that was ingested outside this pipeline."""

    profile: str
    transaction: str


class DailyRun:
    """The run for a single date, with its output paths under ``target``."""

    def __init__(self, spark: SparkSession, target: str, run_date: date):
        self.spark = spark
        self.markers = Location(spark, f"{target}/runs/{run_date.isoformat()}")
        self.raw = f"{target}/raw/{run_date.isoformat()}"
        self.profiles = f"{target}/silver/profiles"
        self.transactions = f"{target}/silver/transactions"
        self.spending = f"{target}/gold/customer_spending"
        self.customer_totals = f"{target}/gold/customer_totals"
        self.category_totals = f"{target}/gold/category_totals"

    def finished_steps(self) -> list[str]:
        """Return the names of the completed steps, as ``<layer>.<table>``."""
        return [name.removesuffix(".done") for name in self.markers.names("*.done")]

    def run_layer(
        self, layer: Layer, steps: Mapping[str, Callable[[], object]]
    ) -> None:
        """Run the layer's unfinished steps concurrently."""

        def run_step(name: str) -> None:
            steps[name]()
            (self.markers / f"{layer}.{name}.done").create_text("")
            log.info("finished %s.%s", layer, name)

        finished = self.finished_steps()
        run_concurrently(
            self.spark,
            *[
                partial(run_step, name)
                for name in steps
                if f"{layer}.{name}" not in finished
            ],
        )


def _parse_text_lines(file_parts: DataFrame) -> DataFrame:
    """Split landed files into lines. Fail on gzip-compressed files, whose rows would otherwise be lost."""
    is_gzip = F.substring("content", 1, len(_GZIP_MAGIC)) == _GZIP_MAGIC
    error = F.raise_error(
        F.concat("object_name", F.lit(" is compressed; deliver it as plain text"))
    )
    return explode_lines(
        reassemble_split_lines(file_parts).withColumn(
            "content", F.when(is_gzip, error).otherwise(F.col("content"))
        )
    )


def run_daily(
    spark: SparkSession,
    source: str | LandedLines,
    target: str,
    run_date: date,
    stop_after: Layer = "gold",
    strict: bool = False,
) -> DailyRun:
    """Run or resume the load for ``run_date``, up to and including the layer ``stop_after``.

    ``source`` is a folder or table of delivered files, or :class:`LandedLines`. With ``strict``, a
    malformed line fails the run instead of being quarantined.
    """
    run = DailyRun(spark, target, run_date)
    is_landed = isinstance(source, LandedLines)

    def read_feed(feed: str) -> DataFrame:
        if is_landed:
            return read_lines(spark, getattr(source, feed))
        return _parse_text_lines(
            Table(spark, run.raw).read().filter(F.col("feed") == feed)
        )

    steps = {
        "raw": (
            {}
            if is_landed
            else {"files": lambda: landing.land_files(spark, source, run.raw)}
        ),
        "silver": {
            "profiles": lambda: silver.load_feed(
                read_feed("profile"), PROFILE, run.profiles, strict
            ),
            "transactions": lambda: silver.load_feed(
                read_feed("transaction"), TRANSACTION, run.transactions, strict
            ),
        },
        "gold": {
            "customer_spending": lambda: gold.publish_spending(
                spark, run.profiles, run.transactions, run.spending
            ),
            "customer_totals": lambda: gold.publish_totals(
                spark, run.transactions, "customer_id", run.customer_totals
            ),
            "category_totals": lambda: gold.publish_totals(
                spark, run.transactions, "category", run.category_totals
            ),
        },
    }
    for layer in LAYERS[: LAYERS.index(stop_after) + 1]:
        run.run_layer(layer, steps[layer])
    return run
