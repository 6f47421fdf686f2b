"""Air-quality panels and alert-stage event studies on Apache Spark."""

from hazeline.session import build_session
from hazeline.sources.tables import Tables
from hazeline.study import Study

__all__ = ["Study", "Tables", "build_session"]
