"""Data profiling for study inputs and CSV exports with unknown schemas."""
