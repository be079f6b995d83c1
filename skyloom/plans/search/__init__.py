"""Embed texts, store and index their vectors, and run nearest-neighbour searches."""
