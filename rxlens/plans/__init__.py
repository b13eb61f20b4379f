"""The job: clean tables, reports, summaries, audits, validation, publishing and runnable jobs."""
