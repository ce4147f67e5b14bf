"""Batch jobs: each reads the ticket tables under a root folder and returns a DataFrame."""
