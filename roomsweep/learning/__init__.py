"""Models fitted on the input tables: room priorities, check durations, fault risk and building zones."""
