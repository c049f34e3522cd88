"""Readers of the landed inputs: filing indexes, filing texts and prospectus archives."""
