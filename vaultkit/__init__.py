"""vaultkit: a Spark-native loader for hub/link/satellite warehouses.

Source tables get MD5 hash keys and audit columns, are split into hubs
(business keys) and satellites (descriptive attributes), are joined into links
(relationships), and are stored as gzip Parquet tables in a staging layer.
History operators keep satellites insert-only and change-driven, and the
enterprise layer receives promoted tables without duplicates.

Everything is expressed with the DataFrame API so Catalyst can prune columns,
push filters into Parquet scans and pick join strategies.
"""

from vaultkit.functions.audit import DEFAULT_LOAD_TS, load_time_literal
from vaultkit.functions.hashing import attribute_text, hash_key

__all__ = ["DEFAULT_LOAD_TS", "attribute_text", "hash_key", "load_time_literal"]
