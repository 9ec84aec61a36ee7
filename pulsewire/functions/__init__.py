"""Column expressions shared by the operators; all are built-in Spark functions."""

from pulsewire.functions.jsonvals import (
    any_text_of, int_of, integer_text, json_type, lenient_double_of, parse_bytes, parse_text, text_of, true_text_of, unpack,
)
from pulsewire.functions.times import (
    parse_iso8601, epoch_seconds, utc_date, utc_hour_start, utc_text, utc_iso_millis,
)
from pulsewire.functions.metrics import engagement_seconds, engagement_pct, with_metrics
