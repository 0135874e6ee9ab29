"""Reporting periods used by the predefined queries."""

FIRST_PERIOD = "2020-01"
YEAR_START = "2025-01"
REPORT_MONTH = "2025-11"
TENURE_MONTH = "2025-10"
FORECAST_MONTH = "2025-06"
PERFORMANCE_YEAR_START = "2024-01"
PERFORMANCE_PERIOD = "2024-11"

# Periods to reprocess after late-arriving corrections are merged.
CORRECTED_PERIODS = ("2025-09", "2026-02")
