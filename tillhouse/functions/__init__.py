"""Shared column expressions for money, time and text."""
