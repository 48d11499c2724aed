"""Source interleaving that keeps every prefix of the training stream at the target weights.

Each source's texts are concatenated in random order and split into fixed-size blocks. A Pfair
schedule assigns each block a slot and keeps every source within one block of its target share.

The stream is planned from document keys and lengths only. Texts are joined to the plan at the end,
so they are shuffled once, or twice if a heavily duplicated row requires salting.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.files import Materializer, temporary_tables
from triplake.llm.documents import doc_key_column, select_key_and_text
from triplake.llm.pfair import PfairSchedule
from triplake.operators.joins import broadcast_if_small, salted_join
from triplake.operators.sizes import SkewedGroups
from triplake.session import materialize, get_shuffle_partitions

Source = str | None

_PLAN_COLUMNS = "slot offset source weight block release deadline epoch".split()


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    total_chars: int | None = None,
    block_chars: int = 8192,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Pack texts into blocks, each from one ``source``, interleaved according to the target weights.

    If ``weights`` is omitted, each source is weighted by ``size ** exponent``, which downweights
    large sources. Weights are never rounded. The stream length is ``total_chars`` (by default the
    combined size of the included sources), rounded up to whole blocks. A source larger than its
    quota is randomly downsampled; a smaller one is repeated in a new ``epoch``.

    Returns one row per document segment in a block. Sort by ``slot`` and ``offset`` to get the
    stream. ``text`` is the document substring from ``start`` to ``end``. ``block`` is numbered per
    source, and ``release <= slot < deadline``. ``weight`` is the source's normalised weight.

    Null is treated as a separate source. Null and empty texts take no space and produce no rows.
    Duplicate rows are all packed. Sources with no positive weight or no text are excluded and the
    remaining weights renormalised. Deadline ties are broken by source name in ascending order.
    """
    if block_chars < 1 or min([total_chars or 0, *(weights or {}).values()]) < 0:
        raise ValueError("need a positive block size, and no negative length or weight")
    spark = docs.sparkSession
    with temporary_tables(spark) as checkpoint:
        entries, texts = checkpoint(_build_entries(docs, seed)), select_key_and_text(
            docs
        )
        if not entries.groupBy("doc").count().filter("count > 1").isEmpty():
            entries, texts = _salt_skewed_entries(
                entries, checkpoint
            ), texts.dropDuplicates(["doc"])
        source_sizes = dict(entries.groupBy("origin.source").sum("length").collect())
        if weights is None:
            weights = {source: size**exponent for source, size in source_sizes.items()}
        sources = sorted(
            filter(weights.get, source_sizes), key=lambda name: (name is None, name)
        )
        source_sizes = {source: source_sizes[source] for source in sources}
        if total_chars is None or not sources:
            total_chars = sum(source_sizes.values())
        n_slots = -(-total_chars // block_chars)
        schedule = PfairSchedule.of([weights[source] for source in sources])

        with_offsets = _assign_offsets(
            entries, _compute_source_quotas(spark, source_sizes, schedule, n_slots)
        )
        slot_assignments = schedule.table(
            spark, n_slots, get_shuffle_partitions(spark)
        ).hint("merge")
        segments = _split_into_blocks(with_offsets, block_chars).join(
            slot_assignments, ["number", "block"]
        )
        segments = segments.withColumn("source", F.col("origin.source"))
        plan = materialize(segments.select(*_PLAN_COLUMNS, "doc", "start", "end"))
    return salted_join(plan, texts.hint("merge"), ["doc"]).selectExpr(
        *_PLAN_COLUMNS,
        "doc.doc_id",
        "start",
        "end",
        "substring(text, start + 1, end - start) AS text",
    )


def _build_entries(docs: DataFrame, seed: int) -> DataFrame:
    """Return each non-empty text's key, source, length and pseudorandom sort key (``draw``)."""
    # Wrap the source in a struct to make joins on it null-safe.
    source_key = F.struct(docs["source"].cast("string").alias("source")).alias("origin")
    length = F.length(docs["text"]).alias("length")
    entries = docs.filter(docs["text"] != "").select(
        doc_key_column(docs).alias("doc"), source_key, length
    )
    return entries.withColumn("draw", F.xxhash64("doc", F.lit(seed)))


def _salt_skewed_entries(entries: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Salt ``draw`` for heavily duplicated rows, checkpointing to pin the nondeterministic salt."""
    if not (skewed_groups := SkewedGroups.find(entries, ["draw"])):
        return entries
    salted_sort_key = F.when(
        skewed_groups.include(["draw"]),
        F.xxhash64("draw", F.monotonically_increasing_id()),
    )
    return checkpoint(entries.withColumn("draw", F.coalesce(salted_sort_key, "draw")))


def _assign_offsets(entries: DataFrame, quotas: DataFrame) -> DataFrame:
    """Add each text's character offset within its source (``before``) and the source's quota.

    Uses a two-level prefix sum: the sort key is split into range buckets, whose totals are summed
    first. This spreads the work across many tasks even when one source dominates the corpus.
    """

    def sum_preceding_lengths(partition_by: Sequence[str], *order_by: str) -> Column:
        window_spec = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("length").over(running_window) - F.col("length")

    bucket_bits = (4 * get_shuffle_partitions(entries.sparkSession)).bit_length()
    bucketed = entries.withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))
    bucket_keys = ["origin", "stretch"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum("length").alias("length"))
    bucket_offsets = bucket_totals.select(
        *bucket_keys, sum_preceding_lengths(["origin"], "stretch").alias("carried")
    )
    doc_offset = F.col("carried") + sum_preceding_lengths(bucket_keys, "draw", "doc")
    buckets = bucket_offsets.join(broadcast_if_small(quotas), "origin")
    return bucketed.join(buckets.hint("shuffle_hash"), bucket_keys).withColumn(
        "before", doc_offset
    )


def _compute_source_quotas(
    spark: SparkSession,
    source_sizes: Mapping[Source, int],
    schedule: PfairSchedule,
    n_slots: int,
) -> DataFrame:
    """Return each source's index (``number``), ``size``, ``weight`` and block limit (``blocks``)."""
    source_indices = range(len(source_sizes))
    columns = {
        "source": pa.array(list(source_sizes), pa.string()),
        "number": pa.array(source_indices, pa.int64()),
        "size": pa.array(list(source_sizes.values()), pa.int64()),
        "weight": pa.array(
            [part / schedule.period for part in schedule.parts], pa.float64()
        ),
        "blocks": pa.array(
            [schedule.blocks_released(i, n_slots) for i in source_indices], pa.int64()
        ),
    }
    quotas = spark.createDataFrame(pa.table(columns))
    return quotas.withColumn("origin", F.struct("source")).drop("source")


def _split_into_blocks(entries: DataFrame, block_chars: int) -> DataFrame:
    """Explode each text into one row per epoch and block it overlaps, up to its source's quota."""
    last_position_sql = "least(position + length, quota) - 1"
    blocks_sql = (
        f"sequence(position DIV {block_chars}, ({last_position_sql}) DIV {block_chars})"
    )
    return (
        entries.withColumn("quota", F.col("blocks") * block_chars)
        .filter("before < quota")
        .withColumn(
            "epoch", F.expr("explode(sequence(0L, (quota - before - 1) DIV size))")
        )
        .withColumn("position", F.expr("epoch * size + before"))
        .withColumn("block", F.expr(f"explode({blocks_sql})"))
        .withColumn("start", F.expr(f"greatest(block * {block_chars} - position, 0)"))
        .withColumn(
            "end", F.expr(f"least((block + 1) * {block_chars} - position, length)")
        )
        .withColumn("offset", F.expr(f"position + start - block * {block_chars}"))
    )
