"""Size-based broadcasting for lookup tables that are usually, but not always, small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, concat_ws, lit, octet_length

from studytrail.session import materialize_and_measure

BROADCAST_BYTES = 64 * 2**20

# Memory overhead per broadcast row, in addition to the size of its values as strings.
_BYTES_PER_ROW = 64


def estimate_broadcast_size(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    row_text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    return coalesce(F.sum(octet_length(row_text) + _BYTES_PER_ROW), lit(0))


def materialize_lookup(
    lookup: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``lookup`` and add a broadcast hint if it fits within ``broadcast_bytes``.

    Otherwise a join shuffles both sides. Because the lookup is read directly from files, adaptive
    query execution can still split skewed partitions.
    """
    materialized, metrics = materialize_and_measure(
        lookup, bytes=estimate_broadcast_size(lookup)
    )
    return (
        broadcast(materialized) if metrics["bytes"] <= broadcast_bytes else materialized
    )
