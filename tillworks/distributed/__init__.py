"""Distributed building blocks for operations that would otherwise process a whole group or table in one task."""
