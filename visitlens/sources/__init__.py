"""Readers and writers for the visit log, labels, lookups and stage outputs."""

from visitlens.sources.tables import (
    VISITS_SCHEMA,
    load_inputs,
    read_lookup_csv,
    read_predictions_csv,
    read_table,
    read_tld_list,
    read_visits,
    require_columns,
    write_predictions_csv,
    write_table,
)

__all__ = [
    "VISITS_SCHEMA",
    "load_inputs",
    "read_lookup_csv",
    "read_predictions_csv",
    "read_table",
    "read_tld_list",
    "read_visits",
    "require_columns",
    "write_predictions_csv",
    "write_table",
]
