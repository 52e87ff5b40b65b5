"""Output sinks: partitioned Parquet tables with merge support, and file exports for users and downstream systems."""
