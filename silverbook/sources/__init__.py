"""Sources and sinks: landed rows, the manifest, raw workbooks, durable tables."""
