"""Supply-network planning on Spark: sourcing eligibility, lead times and costs."""

from lanewright.settings import Settings
from lanewright.sources.scratch import scratch_scope
from lanewright.sources.store import TableStore
from lanewright.sources.tables import Tables

__all__ = ["Settings", "TableStore", "Tables", "scratch_scope"]
