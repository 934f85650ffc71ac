"""cellar: operational-data jobs on Spark.

Archive and merge database tables, apply bulk changes to keyed and versioned
wide-column tables, search and facet documents, catalog binary objects, and
ingest, count and join message streams. Every job is a DataFrame, SQL or
Structured Streaming plan; nothing is collected to the driver.
"""

from cellar.session import get_session, work_dir

__all__ = ["get_session", "work_dir"]
