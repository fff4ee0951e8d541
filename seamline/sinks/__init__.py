"""Sinks that publish results atomically, so readers never see partial output."""
