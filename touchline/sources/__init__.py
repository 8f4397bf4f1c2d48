"""Readers and writers for landing zone files, input tables and the warehouse."""
