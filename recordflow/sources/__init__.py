"""Inputs: line tables and their copies, delimited fields by position, message topics."""
