"""Generic relational operators the finance jobs are built from."""
