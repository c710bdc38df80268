"""Replication of the operational table to the raw JSON replica, and audits of that replica."""
