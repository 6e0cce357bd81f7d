"""Whole jobs composed from the operators: the silver load, reports and analyses."""
