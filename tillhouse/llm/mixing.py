"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of its queue, including itself, divided by the source's weight. Documents are scheduled by
finish time until the budget is used up. Every prefix of the mix therefore has the target proportions, and
an exhausted source's share is redistributed to the others by weight.

The scheduled documents form a prefix of each queue, so a source's last scheduled position acts as a cutoff
for all of its documents. This lets the mix be applied to a corpus without shuffling any text.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.rows import packed, text_or_empty, unpack_columns
from tillhouse.operators.joins import Lookup, join_null_safe
from tillhouse.operators.running import RunningAggregate, with_running_aggregates
from tillhouse.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_running_aggregates(
        sources,
        [],
        [F.asc_nulls_last("source")],
        {"rank": RunningAggregate("sum", F.lit(1), "previous")},
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    ).drop("rank")


def _allocate_targets(
    sources: DataFrame, budget: float, total_weight: float, epochs: int
) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``epochs`` times its size.

    Sources are exhausted in order of size-to-weight ratio. For each source, assuming all earlier ones are
    exhausted gives a lower bound on the allocation per unit of weight. The largest of these bounds is exact.
    """
    capacity = epochs * F.col("source_size")
    weight = F.col("weight")
    preceding_totals = {
        "dry_size": RunningAggregate("sum", capacity, "previous"),
        "dry_weight": RunningAggregate("sum", weight, "previous"),
    }
    with_totals = with_running_aggregates(
        sources.filter(weight > 0), [], [capacity / weight, "source"], preceding_totals
    )
    lower_bound = F.try_divide(
        budget - F.col("dry_size"), total_weight - F.col("dry_weight")
    )
    size_per_weight = with_totals.agg(F.max(lower_bound)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(capacity.cast("double"), weight * size_per_weight)
    )


class SourceMix:
    """A weighted mix of ``documents`` (``doc_id``, ``source``, ``text``), ``budget_share`` times their total size.

    ``weights`` maps sources to weights; unlisted sources are excluded. If it is a sequence, weights are assigned
    round-robin to the sources in code point order. Each document is scheduled at most ``epochs`` times.
    ``size`` is the document size expression and defaults to the word count. The mix is deterministic for the
    same rows and ``seed``.

    A null source is treated as a regular source and sorts last. Null and empty texts have size 0 and use no
    budget. Long texts are never truncated. IDs may be null or duplicated; rows with the same ID, source and
    text are scheduled together. Ties in finish time are broken by source. Empty input gives an empty mix.
    Other columns are ignored, and :meth:`apply` passes them through unchanged.

    ``schedule`` has one row per scheduled document and epoch: ``doc_id``, ``source``, ``epoch``, ``size``,
    ``finish`` and ``served``, the cumulative size of the mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        budget_share: float = 1.0,
        epochs: int = 1,
        size: Column | None = None,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(weight_values) < 0
            or budget_share < 0
            or epochs < 1
        ):
            raise ValueError(
                "a mix needs weights and a budget that aren't negative, and at least one epoch"
            )
        self._epochs = epochs
        self._ticket = F.xxhash64(F.lit(seed), "doc_id", text_or_empty())
        size = (
            F.zeroifnull(word_count() if size is None else size)
            .cast("long")
            .alias("size")
        )
        self._sized = materialize(
            documents.select("doc_id", "source", size, self._ticket.alias("ticket"))
        )

        source_sizes = materialize(
            self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = _add_weights(source_sizes, weights)
        total_size, total_weight = sources.agg(
            F.sum("source_size"), F.sum("weight")
        ).first()
        self.budget = budget_share * (total_size or 0)
        target_lookup = Lookup(
            _allocate_targets(sources, self.budget, total_weight or 0.0, epochs),
            ["source"],
        )

        scheduled = self._served(target_lookup)
        self.schedule = scheduled.select(
            "doc_id", "source", "turn.epoch", "size", "finish", "served"
        )
        cutoffs = scheduled.groupBy("source").agg(F.max("turn").alias("last_turn"))
        self._sources = Lookup(
            join_null_safe(target_lookup.rows, cutoffs, ["source"], "left"), ["source"]
        )

    def shares(self) -> DataFrame:
        """Return each document's ``size``, ``taken`` and ``copies``, with its source's ``source_size`` and ``target``."""
        with_copies = self._sources.attach(self._sized).withColumn(
            "copies", F.size(self._turns_served())
        )
        scheduled_size = (F.col("size") * F.col("copies")).alias("taken")
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            scheduled_size,
            "source",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the documents in the mix, repeating each row once per time it is scheduled."""
        with_cutoffs = self._sources.attach(
            packed(documents, source="source", ticket=self._ticket)
        )
        return unpack_columns(
            with_cutoffs.select("row", F.explode(self._turns_served()))
        )

    def _turns(self) -> Column:
        """Return a document's sort key within its source's queue for each epoch."""
        return F.transform(
            F.sequence(F.lit(0), F.lit(self._epochs - 1)),
            lambda epoch: F.struct(
                epoch.alias("epoch"), F.xxhash64("ticket", epoch).alias("draw")
            ),
        )

    def _turns_served(self) -> Column:
        return F.filter(self._turns(), lambda sort_key: sort_key <= F.col("last_turn"))

    def _served(self, source_lookup: Lookup) -> DataFrame:
        """Return the queue entries within budget. Both running sums are range-sorted, so no source has to fit in one task."""
        doc_sizes = self._sized.groupBy("source", "doc_id", "ticket").agg(
            F.sum("size").alias("size")
        )
        weighted = source_lookup.attach(doc_sizes).filter(F.col("weight") > 0)
        entries = weighted.select(
            "doc_id", "source", "size", "weight", F.explode(self._turns()).alias("turn")
        )
        queued = with_running_aggregates(
            entries, ["source"], ["turn"], {"queued": RunningAggregate("sum", "size")}
        )
        with_finish_times = queued.withColumn(
            "finish", F.col("queued") / F.col("weight")
        ).drop("queued", "weight")
        schedule_order = ["finish", F.asc_nulls_last("source"), "turn"]
        merged = with_running_aggregates(
            with_finish_times,
            [],
            schedule_order,
            {"served": RunningAggregate("sum", "size")},
        )
        return merged.filter(F.col("served") <= self.budget)
