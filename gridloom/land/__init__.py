"""Derive land, crop and water modes and activity ratios from wide-format land cluster files."""
