"""Rerunnable batch jobs that read and write the stored tables."""
