"""Sources and sinks: staged Parquet tables, CSV code maps, report writers and catalog tables."""
