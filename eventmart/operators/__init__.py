"""DataFrame-to-DataFrame building blocks: routing, staging, history, facts, funnels,
session analytics, revenue, reports and data-quality checks."""
