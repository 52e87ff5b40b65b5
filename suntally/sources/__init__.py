"""Readers that parse delivered files into typed rows and report all rejected input."""
