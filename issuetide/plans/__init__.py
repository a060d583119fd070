"""Whole jobs: the bug report, saved reports and job entry points."""
