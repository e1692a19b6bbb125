"""Audit log recording the actor, operation, table and timestamp of each change."""
