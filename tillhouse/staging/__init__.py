"""Staging layer: one dimension table per hierarchy level, and fact tables that reference them."""
