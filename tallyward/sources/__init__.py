"""Readers for the input tables and nested JSON exports. None of them use schema inference."""
