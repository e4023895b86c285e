"""Column expressions and row filters shared by the readers and operators."""

from stationlens.functions.columns import (
    blank_to_null, compact_date, decimal_text, is_blank, scale_tenths, to_decimals,
    truncate_tenths, year_month,
)
from stationlens.functions.filters import (
    filter_after, filter_below, filter_from_month,
    filter_months, filter_positive, filter_quality_flagged, filter_quality_passed,
    filter_states, filter_years, quality_passed,
)
