"""Readers for the event logs, and writers for tables and relational databases."""
