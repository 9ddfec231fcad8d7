"""Analyses comparing statements' memory grants with their required memory."""
