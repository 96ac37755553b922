"""Cost and usage analytics for a compute platform, on Apache Spark."""

from costloom.config import Period, Rates, Scope
from costloom.model import CostModel

__all__ = ["CostModel", "Period", "Rates", "Scope"]
