"""Insert-only loads into stored tables.

A load first fixes the rows it will add (written into the shared
folder), then appends them. Re-reading the result after the append therefore
still shows what was added, and a replay of the same batch adds nothing
because every key it holds is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultkit.operators.history import new_keys
from vaultkit.session import fixed
from vaultkit.sources.catalog import Layer, layer_table, store_table


def append_new_keys(batch: DataFrame, layer: Layer, table: str, key: str) -> DataFrame:
    """Append batch rows whose key the stored table lacks; return the rows appended.

    ``batch`` must already hold one row per key. One writer per table.
    """
    stored = layer_table(batch.sparkSession, layer, table)
    delta = fixed(batch if stored is None else new_keys(batch, stored, key))
    store_table(delta, layer, table, mode="append")
    return delta
