"""Typed readers for the input tables and receipt folders."""
