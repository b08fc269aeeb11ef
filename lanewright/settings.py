"""Business parameters for a planning run."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

DAILY_RULES = (
    "exclusive_sources",
    "max_distance_sources",
    "cheapest_source_fallback",
    "fixed_collections",
    "zip_collections",
    "relocation_sources",
)


@dataclass(frozen=True)
class Settings:
    """Parameters that planners can configure for each run.

    Attributes:
        rules: the enabled rules, always applied in priority order.
            ``unmatched_collections`` and ``table_relocations`` are disabled unless listed.
        stand_in_cost: the fallback cost per load for a lane with no rate.
        units_per_load: the number of units in one quoted load.
        default_tier_value: the fallback cost per unit for a lane with no rate.
        relocation_area: the planning area whose sites are eligible for relocations.
        relocation_max_distance: relocation lanes must be shorter than this many miles.
        relocation_date: ``eff``, ``disc`` and ``nonewsupplydate`` of permit-based relocations.
        permit_grades: the grade tokens that identify items in relocation permits.
    """

    rules: tuple[str, ...] = DAILY_RULES
    stand_in_cost: Decimal = Decimal(999)
    units_per_load: int = 480
    default_tier_value: Decimal = Decimal(10)
    relocation_area: str = "NA"
    relocation_max_distance: int = 800
    relocation_date: date = date(1970, 1, 1)
    permit_grades: tuple[str, ...] = ("AR", "RU")

    def __post_init__(self) -> None:
        if self.units_per_load <= 0:
            raise ValueError("units_per_load must be positive")
        if not self.rules or not self.permit_grades:
            raise ValueError("rules and permit_grades must not be empty")


DEFAULT_SETTINGS = Settings()
