"""Shared test utilities: synthetic data, naive reference implementations of the jobs, and comparison helpers."""
