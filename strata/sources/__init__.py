"""Sources and sinks: landed-file ingestion, schema tracking and catalog tables."""
