"""Streaming extraction over decoded factsheets that keep arriving."""
