"""Operators of keyedflow."""
