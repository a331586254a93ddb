"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from visitlens.functions.hosts import host_labels, host_tokens, tld_of, tld_line_clean
from visitlens.functions.values import (
    AGE_BUCKETS,
    MAKER_ALIASES,
    OS_ALIASES,
    age_bucket,
    canonical,
    clean_label,
    decimal_comma,
    nan_to_null,
    normalise_region,
    utc_date,
    weekday,
)

__all__ = [
    "AGE_BUCKETS",
    "MAKER_ALIASES",
    "OS_ALIASES",
    "age_bucket",
    "canonical",
    "clean_label",
    "decimal_comma",
    "host_labels",
    "host_tokens",
    "nan_to_null",
    "normalise_region",
    "tld_line_clean",
    "tld_of",
    "utc_date",
    "weekday",
]
