"""Plans: the queries and jobs, each a function of (spark, root) that reads
the landed tables under ``root`` and returns a DataFrame (queries) or writes
tables and returns a report (jobs)."""
