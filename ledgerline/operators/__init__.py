"""Operators over the sales fact table and its intake tables."""
