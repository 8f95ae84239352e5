"""Telephony and messaging operations analytics on Spark.

The package turns landed telecom back-office data (SIP response counts,
route and chart pages, call detail records, campaign-history pages) into
route-quality reports, call-record exports and a keyed campaign table.

Layout:

* ``functions``  - column expressions (whitespace, parsing, codes, formats, periods)
* ``sources``    - decoders for landed pages and remote fetch scans
* ``operators``  - DataFrame -> DataFrame steps per domain (SIP, campaigns, CDR)
* ``sinks``      - file exports (CSV, zip) and the versioned snapshot table
* ``plans``      - end-to-end jobs over a folder of tables, one per report
* ``streaming``  - Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
