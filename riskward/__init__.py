"""Risk modelling and triage on large, messy tables of case records."""

__version__ = "0.1.0"
