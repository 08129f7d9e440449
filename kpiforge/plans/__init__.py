"""Whole jobs composed from the operators: the KPI build and one function per report."""
