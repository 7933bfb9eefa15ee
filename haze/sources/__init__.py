"""Readers and writers for the sensor feeds: sink folders, metric lines, vendor exports, archive."""
