"""Core streaming programs (monitor, trending, scores, console, capture) and their extensions."""
