"""End-to-end jobs that read text files and write result files or typed tables."""
