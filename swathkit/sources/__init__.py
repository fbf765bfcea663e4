"""Readers that parse stored tables and raw documents into typed rows."""
