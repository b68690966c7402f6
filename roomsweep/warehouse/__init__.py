"""Warehouse tables: cleaned exports, quarantined rows, the current timetable and the check ledger."""
