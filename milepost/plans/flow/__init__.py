"""Traffic volume and speed aggregates for dashboards and planning."""
