"""Reports as DataFrame plans over the typed business and review tables.

* ``ratings`` - means, rankings, top k, per-business and per-user statistics,
  approximate distinct reviewers and medians, monthly volume, saved-file checks.
* ``places`` - businesses and reviews in a place, place rankings and summaries.
* ``details`` - deduplicated business lines, details of the top k, conflicts.
* ``integrity`` - review deduplication and upserts, orphan and unreviewed checks.
* ``categories`` - per-category pairs, ratings and top k.
* ``quality`` - per-file load counts and the one-pass ingest to typed tables.
* ``reports`` - the text outputs and the report run.
* ``blocks`` - each building block run on its own over whole tables.
* ``report_sql`` - DuckDB statements of what the reports return, for tests.
"""
