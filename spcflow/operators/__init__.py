"""Generic table operators used by the domain reports."""
