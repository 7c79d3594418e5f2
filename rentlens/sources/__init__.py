"""Sources and sinks: stored tables, JSON lines and versioned tables."""
