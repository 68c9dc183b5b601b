"""Runnable jobs that read input paths, apply operators and write results and reports."""
