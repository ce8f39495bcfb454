"""Readers and writers for raw files, tables and temporary storage."""
