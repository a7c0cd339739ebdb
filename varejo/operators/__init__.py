"""Reusable DataFrame operators: keys, period roll-ups, top-k, look-ups."""
