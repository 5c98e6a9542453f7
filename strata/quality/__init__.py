"""Data quality audits, business rules, reconciliations and the quality gate for loads."""
