"""Filter documents by id, avoiding a shuffle of their text where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_IDS = 1_000_000


def filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``documents`` with a ``semi`` or ``anti`` join on ``doc_id``.

    Broadcasts ``ids`` if it has at most ``MAX_BROADCAST_IDS`` rows; otherwise both sides are
    shuffled. ``ids`` is evaluated twice, once for the count and once for the join.
    """
    ids = ids.select("doc_id")
    can_broadcast = ids.count() <= MAX_BROADCAST_IDS
    return documents.join(
        broadcast(ids) if can_broadcast else ids.distinct(), "doc_id", how
    )
