"""Batch question answering over the tables for a log of research questions, with source citations."""
