"""marketlake: a PySpark marketing analytics lake.

Four marketing feeds (ad delivery, site analytics, CRM stage history and
email engagement) flow through three layers:

* bronze  - typed rows with audit columns, quarantine and run accounting
* silver  - newest delivery per natural key, enriched with campaign attributes
* gold    - daily marts: campaign ROI, lead funnel, channel attribution,
            email engagement

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans, prunes and distributes the work.  Jobs in
:mod:`marketlake.plans` compose operators and persist tables with
:mod:`marketlake.sinks`; :mod:`marketlake.streaming` runs the same steps on
files as they land.
"""

__version__ = "0.1.0"
