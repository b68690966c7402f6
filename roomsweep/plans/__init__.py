"""Inspection plans: the two standard plans, the jobs that publish them, and their variants."""
