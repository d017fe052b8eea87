"""Streaming loads: insert-only hubs and links, change-driven satellites.

Sources are read with Structured Streaming and a declared schema. Insert-only
tables are merged per micro-batch by ``foreachBatch`` (new keys only);
change-driven satellites keep each key's last position and version in the
stream's state store (``applyInPandasWithState``) and write the flagged rows
per micro-batch. Progress lives in a checkpoint folder and every write is
guarded so a replayed micro-batch adds nothing twice.
"""
