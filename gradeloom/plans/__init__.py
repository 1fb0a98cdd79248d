"""Lazy DataFrame plans for the grades domain, shared across jobs."""
