"""Whole jobs: one per published table, plus the multi-table runs."""
