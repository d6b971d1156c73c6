"""Brute-force, pure-Python reference implementations of each job. They share no code with the library."""
