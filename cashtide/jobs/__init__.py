"""End-to-end batch jobs that read DataFrames or files and write results to output folders."""
