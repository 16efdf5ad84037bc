"""Readers and writers for the raw logs, catalog tables and keyed JSON logs."""

from shoplens.sources.tables import read_table, read_event_log, read_metadata_log, read_event_log_stream
from shoplens.sources.keyed_log import append_keyed_log, read_keyed_log

__all__ = ["read_table", "read_event_log", "read_metadata_log", "read_event_log_stream",
           "append_keyed_log", "read_keyed_log"]
