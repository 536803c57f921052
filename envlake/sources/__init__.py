"""Readers of raw tables and API responses, and writers of the bronze layer."""
