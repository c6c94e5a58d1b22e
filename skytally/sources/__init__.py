"""Data sources and sinks: Parquet tables, a relational database, the weather service and text encoders."""
