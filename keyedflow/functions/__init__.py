"""Functions of keyedflow."""
