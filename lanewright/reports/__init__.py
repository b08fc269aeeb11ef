"""Reports for planners and freight buyers. Reports never modify a plan."""
