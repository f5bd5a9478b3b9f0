"""Sources and sinks: declared raw schemas, readers and warehouse tables."""
