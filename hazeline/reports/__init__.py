"""SQL views over the warehouse, and the built-in reports that query them."""

from hazeline.reports.catalog import STANDING_REPORTS, control_totals, load_report
from hazeline.reports.views import open_views, register_views

__all__ = [
    "STANDING_REPORTS",
    "control_totals",
    "load_report",
    "open_views",
    "register_views",
]
