"""Batch jobs that process inputs and write their results to an output location."""
