"""Shared test utilities: synthetic inputs, pure-Python reference implementations and assertion helpers."""
