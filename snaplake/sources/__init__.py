"""Data sources and storage: the API, input tables and lake directories."""
