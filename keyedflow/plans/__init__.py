"""Plans of keyedflow."""
