"""Depth-first ordering of reply trees of any depth and width, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tabscore.cluster import checkpoint
from tabscore.operators.ordering import RANGE_COLUMN, SortKeys


def add_preceding_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortKeys,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of each group, ignoring nulls.

    ``RANGE_COLUMN`` must be non-decreasing along ``order_by``. The window runs within each range
    and one row per range carries the maximum forward, so no task has to process a whole group.
    """

    def preceding_window(keys: Sequence[str], sort_keys: SortKeys):
        return (
            Window.partitionBy(*keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    keys = [*group_cols, RANGE_COLUMN]
    carry_df = (
        df.groupBy(*keys)
        .agg(F.max(value).alias("_carried"))
        .withColumn(
            "_carried",
            F.max("_carried").over(preceding_window(group_cols, [RANGE_COLUMN])),
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        df.withColumn(output_col, F.max(value).over(preceding_window(keys, order_by)))
        .join(carry_df.hint("merge"), keys, "left")
        .withColumn(output_col, greatest(output_col, "_carried"))
        .drop("_carried")
    )


def compute_reply_order(replies: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return ``(message_id, conversation_id, position, reply_depth)`` for each message.

    The ``(message_id, parent_id)`` rows must form a forest and have a ``RANGE_COLUMN`` that follows
    ``order_by``, which sorts siblings and must end in ``message_id``. An Euler tour links each
    message's entry and exit events to their predecessors. Pointer jumping then sums the deltas back
    to the root (Tarjan and Vishkin, 1985) in about log2(largest thread size) joins, none with a hot
    key. Completed threads are filtered out, so one long thread does not keep the others iterating.
    """
    events = checkpoint(_build_euler_tour(replies, order_by))
    completed = []
    is_entry = ~col("stop.is_exit")
    while not events.filter(is_entry & col("back").isNotNull()).isEmpty():
        updated = checkpoint(_jump_pointers(events))
        completed.append(updated.filter("is_done").drop("is_done"))
        events = updated.filter(~col("is_done")).drop("is_done")
    entries = reduce(DataFrame.unionByName, completed, events).filter(is_entry)
    return entries.select(
        "stop.message_id", "conversation_id", "position", "reply_depth"
    )


def _tour_event(message_id: Column | str, is_exit: bool) -> Column:
    message_id = col(message_id) if isinstance(message_id, str) else message_id
    event = struct(message_id.alias("message_id"), lit(is_exit).alias("is_exit"))
    return when(message_id.isNotNull(), event)


def _build_euler_tour(replies: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each event (``stop``), its predecessor (``back``), and position and depth deltas."""
    is_reply = col("parent_id").isNotNull()
    # Give each root its own sibling group to avoid skew on the null parent_id.
    siblings = replies.withColumn(
        "family",
        coalesce(_tour_event("parent_id", False), _tour_event("message_id", True)),
    )
    last_children = (
        replies.filter(is_reply)
        .groupBy("parent_id")
        .agg(F.max(struct(*order_by)).alias("youngest"))
        .withColumnRenamed("parent_id", "message_id")
    )

    def build_step(
        event: Column, predecessor: Column, position_delta: Column, depth_delta: Column
    ) -> Column:
        return struct(
            event.alias("stop"),
            predecessor.alias("back"),
            when(~is_reply, col("message_id")).alias("conversation_id"),
            position_delta.cast("long").alias("position"),
            depth_delta.cast("long").alias("reply_depth"),
        )

    before_entry = coalesce(
        _tour_event("elder.message_id", True), _tour_event("parent_id", False)
    )
    before_exit = coalesce(
        _tour_event("youngest.message_id", True), _tour_event("message_id", False)
    )
    entry_step = build_step(
        _tour_event("message_id", False), before_entry, is_reply, is_reply
    )
    exit_step = build_step(
        _tour_event("message_id", True), before_exit, lit(0), lit(-1)
    )
    return (
        add_preceding_max(siblings, ["family"], order_by, struct(*order_by), "elder")
        .join(last_children, "message_id", "left")
        .select(
            inline(
                when(is_reply, array(entry_step, exit_step)).otherwise(
                    array(entry_step)
                )
            )
        )
    )


def _jump_pointers(events: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, linking each event to its predecessor's predecessor.

    An event that has reached its root is marked ``is_done`` once no other event points to it, since
    it cannot be referenced in a later round.
    """
    targets = events.select(col("stop").alias("sought"), struct("*").alias("target"))
    sources = events.select(col("back").alias("sought"), struct("*").alias("seeker"))
    target, source = col("target"), col("seeker")
    advanced = target.withField("stop", source["stop"]).withField("is_done", lit(False))
    for name in ("position", "reply_depth"):
        advanced = advanced.withField(name, target[name] + source[name])
    resolved = when(
        target["back"].isNull(), target.withField("is_done", source.isNull())
    )
    next_events = array_compact(array(when(source.isNotNull(), advanced), resolved))
    return targets.join(sources.dropna(subset="sought"), "sought", "left").select(
        inline(next_events)
    )
