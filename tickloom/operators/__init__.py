"""Shared DataFrame operators. All avoid concentrating a hot key in a single task."""
