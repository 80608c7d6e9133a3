"""Readers and writers for input tables, portal downloads, CSV, GeoJSON and stored tables."""
