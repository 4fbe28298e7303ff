"""Packing token pieces into fixed-length training sequences.

Spark computes a histogram of piece lengths, and ``plan_packing`` turns it into patterns. Each piece
then gets a row number within its length, which determines its sequence and offset. Row numbering
uses range partitioning, so it tolerates skew when most pieces have the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabscore.cluster import checkpoint, create_local_df
from tabscore.llm.packing_plan import PackingPattern, plan_packing
from tabscore.llm.tokens import ID_BYTES
from tabscore.operators.ordering import number_rows

_SLOT_SCHEMA = (
    "length long, _from long, _until long, _copies long, _sequence long, _offset long"
)


def pack_pieces(pieces: DataFrame, window: int = 2048, max_depth: int = 3) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are assigned in hash order of ``doc_id`` and ``start``, which may be null or duplicated:
    every row gets a unique position. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and other columns are preserved. Empty input produces an empty result. Raises ``ValueError`` for
    lengths not between 1 and ``window``, which ``tokenize_into_pieces`` never produces.
    """
    pieces = checkpoint(pieces.drop("sequence_id", "offset"))
    length = when(col("length").between(1, window), col("length")).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length between 1 and {window}."
        )

    # Each pattern exhausts a length or a least-squares count, so ``window`` bounds the slot count.
    slots = create_local_df(
        pieces.sparkSession,
        _iter_slots(plan_packing(histogram, max_depth)),
        _SLOT_SCHEMA,
    )
    keyed = pieces.select(
        "length", xxhash64("doc_id", "start").alias("draw"), struct("*").alias("piece")
    )
    numbered = number_rows(keyed, ["draw"], ["length"], "number")
    index_in_slot = col("number") - col("_from")
    return (
        numbered.join(broadcast(slots), "length")
        .filter((index_in_slot >= 0) & (col("number") < col("_until")))
        .select(
            "piece.*",
            expr("_sequence + (number - _from) div _copies").alias("sequence_id"),
            (col("_offset") + index_in_slot % col("_copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def _iter_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the row number range and sequence placement for each length in each pattern."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in Counter(pattern.lengths).items():
            start = assigned_counts[length]
            assigned_counts[length] += copies * pattern.repeats
            yield length, start, assigned_counts[length], copies, sequence_id, offset
            offset += copies * length
        sequence_id += pattern.repeats


def assemble_sequences(
    packed: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build ``(sequence_id, doc_ids, offsets, n_tokens, ids)`` from packed pieces with ``ids``.

    A sequence is padded to ``window``, unless its length is already a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        "n_tokens",
        rpad(ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
    )
