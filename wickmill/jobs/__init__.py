"""Jobs that write tables: the collector, backfills, imports and warehouse maintenance."""
