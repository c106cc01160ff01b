"""Readers and writers: raw capture lines, CSV exports, report files, tables."""
