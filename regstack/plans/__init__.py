"""Composed jobs: a registry's layers wired together, and the monthly loads."""
