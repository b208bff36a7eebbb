"""Load jobs that keep the stored tables up to date, plus their dry runs and logs."""
