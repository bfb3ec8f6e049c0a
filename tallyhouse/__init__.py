"""Tallyhouse: a layered sales warehouse and its reports, on Apache Spark.

Source files are loaded into bronze (raw), silver (cleaned and validated) and gold (a star schema),
with an audit trail of every load. ``tallyhouse.plans.jobs`` runs the loads and
``tallyhouse.reports`` queries the result.
"""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
