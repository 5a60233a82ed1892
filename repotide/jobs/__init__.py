"""Batch jobs that handle storage I/O and delegate transformations to the operators."""
