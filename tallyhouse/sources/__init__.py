"""Readers and writers for source files, stored tables, the audit trail and scratch space."""
