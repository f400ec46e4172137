"""Relational building blocks: the star's dimensions and fact, subtotals and
ranks, hierarchy validation, audits, approximate aggregates and clustering."""
