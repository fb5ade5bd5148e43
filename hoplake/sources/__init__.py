"""Sources and sinks: input tables, the paginated API and data lake tables."""
