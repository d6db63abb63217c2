"""Sinks of keyedflow."""
