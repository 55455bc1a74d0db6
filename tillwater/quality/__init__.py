"""Data quality rules, rule enforcement, and audits of the medallion layers."""
