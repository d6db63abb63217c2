"""Sources of keyedflow."""
