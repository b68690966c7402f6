"""Reports on plans, staffing, room utilization, logged inspections and the data quality of the exports."""
