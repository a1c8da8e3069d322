"""Typed scans, snapshots and the relational-database connector."""
