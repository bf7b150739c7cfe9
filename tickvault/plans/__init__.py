"""Runnable jobs: each reads the lake's tables from a folder and returns the dataset it builds."""
