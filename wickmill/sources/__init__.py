"""Sources and sinks: input tables, landing files, the bar warehouse and merge target tables."""
