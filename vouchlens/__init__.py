"""Validate, profile and investigate a member-referral programme with PySpark."""

__version__ = "0.1.0"
