"""Readers and writers for the patient tables."""
