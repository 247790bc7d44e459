"""Column expressions shared by the jobs: cleansing rules, printed labels, array helpers."""
