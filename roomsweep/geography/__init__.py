"""Geospatial jobs: building clusters, zone geometry, walking routes and zone rebalancing."""
