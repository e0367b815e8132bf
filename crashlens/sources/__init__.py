"""Feed readers and table writers."""

from crashlens.sources.feeds import (
    current_crashes,
    current_persons,
    latest_versions,
    read_crash_reports,
    read_person_reports,
    read_report_requests,
    read_search_phrases,
    table_path,
)

__all__ = [
    "current_crashes",
    "current_persons",
    "latest_versions",
    "read_crash_reports",
    "read_person_reports",
    "read_report_requests",
    "read_search_phrases",
    "table_path",
]
