"""Readers for student records and storage for job outputs."""
