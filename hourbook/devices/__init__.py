"""Cleaning and analysis of the free-text device names in tester responses."""
