"""Standalone examples of each building block on the warehouse tables, as a starting point for new jobs."""
