"""sitewatch: website audit and traffic analytics as Spark DataFrame jobs.

The library turns stored crawl responses, visitor events, click-bot logs,
search result links, exported analytics reports and saved audit reports into
technical audits, link reachability, keyword reports and clusters, health
scores and their history, traffic reports and click trends, for many sites and
dates in one job.

Layout:

- ``sitewatch.sources``   readers, declared schemas, writers and ingest jobs
- ``sitewatch.functions`` column expressions (HTML signals, URL rules, labels)
- ``sitewatch.operators`` DataFrame -> DataFrame operators
- ``sitewatch.plans``     end-to-end jobs taking ``(spark, data_dir)``
- ``sitewatch.streaming`` Structured Streaming jobs
"""

__version__ = "0.1.0"
