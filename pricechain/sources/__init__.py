"""Sources and sinks: input tables, releases, body parsing, marts and the lake."""
