"""Readers for log files and job output folders."""
