"""The record and message jobs as DataFrame -> DataFrame functions."""
