"""Structured Streaming jobs: closing 15-minute slots and the per-slot report stream."""
