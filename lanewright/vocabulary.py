"""Code values and key columns shared by the planning tables."""

# Values of loc_master.loc_type. Plants and service sites are collectively called "sites".
PLANT = 2
CUSTOMER = 3
SERVICE_SITE = 4

# Values of item_master.u_stock.
TO_COLLECT = "A"
TO_REPAIR = "B"
READY = "C"

# Values of sku_demand.category.
ISSUE = 1
COLLECTION = 10

# Values of forecast_units.dmdgroup that identify issue forecasts.
ISSUE_FORECAST_GROUPS = ("ISS", "CPU")

# The value of source_limits.de that makes an exclusive source binding.
BINDING = "E"

# Placeholder used in reports for a missing area, material or country.
UNKNOWN = "UNKNOWN"

# Key columns.
NEED_KEY = ["item", "dest"]
ROUTE_KEY = ["item", "dest", "source"]
LABELLED_ROUTE_KEY = ["item", "dest", "source", "sourcing"]
LANE_KEY = ["source", "dest"]
POSTAL_LANE_KEY = ["source_pc", "dest_pc"]
COUNTRY_LANE_KEY = ["source_pc", "dest_pc", "source_co", "dest_co"]
