"""Recipes and jobs: the customer and account rules, the extract stage and the audits."""
