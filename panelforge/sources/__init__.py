"""Readers and writers: panel tables, CSV landings, zones and the indicator API."""
