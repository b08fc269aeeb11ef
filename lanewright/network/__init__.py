"""Network-wide analyses: graph structure, geography and workload allocation."""
