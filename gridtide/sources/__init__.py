"""Readers for landed collector data: responses, snapshots, readings and exported history."""
