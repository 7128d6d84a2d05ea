"""Connectors: the tick topic (Kafka or a record folder), the landing zone, Parquet tables,
JDBC tables and the alert webhook."""
