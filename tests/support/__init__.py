"""Test data, assertion helpers and Python reference implementations of the library's computations."""
