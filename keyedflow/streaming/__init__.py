"""Streaming of keyedflow."""
