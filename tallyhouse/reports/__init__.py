"""Spending, wealth and investment reports, implemented as functions over the data marts."""
