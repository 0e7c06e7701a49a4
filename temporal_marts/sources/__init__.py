"""Table layouts, readers and writers (sources and sinks)."""
