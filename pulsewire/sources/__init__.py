"""Readers for the stored tables and the topic logs."""

from pulsewire.sources.tables import TABLE_SCHEMAS, read_table, table_path
from pulsewire.sources.logs import LOG_SCHEMA, read_log, read_kafka, distinct_records

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path", "LOG_SCHEMA", "read_log",
           "read_kafka", "distinct_records"]
